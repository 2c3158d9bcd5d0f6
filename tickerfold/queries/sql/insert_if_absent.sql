SELECT symbol, date, ingest_seq, period, revenue, netincome, fetched_at >= '2024-01-01 00:00:00Z' AS appended
FROM {{finite income_statements}}
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY appended, ingest_seq) = 1

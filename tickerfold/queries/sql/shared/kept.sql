-- The first arrival of each symbol and date.
SELECT * FROM {{finite}}
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1

SELECT * FROM {{finite}}
WHERE symbol IS NOT NULL AND date IS NOT NULL AND period IN ('Q1', 'Q2', 'Q3', 'Q4')
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1

-- What a typed table holds after two loads: the first arrival of each key in the first load that has it.
FROM main.source_table
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at >= '2024-01-01 00:00:00Z', ingest_seq) = 1

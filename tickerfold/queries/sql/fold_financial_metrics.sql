SELECT * EXCLUDE (ingest_seq) FROM {{fact_entries}}

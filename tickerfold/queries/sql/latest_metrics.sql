SELECT symbol, metric_type, date, period, ingest_seq, count(*) OVER (PARTITION BY symbol, metric_type) AS n_facts
FROM {{fact_rows}}
QUALIFY row_number() OVER (PARTITION BY symbol, metric_type ORDER BY date DESC NULLS LAST) = 1

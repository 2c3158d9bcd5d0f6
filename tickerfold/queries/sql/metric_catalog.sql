SELECT metric_type, metric, count(*) AS n_facts, count(DISTINCT symbol) AS n_symbols,
    min(date) AS first_date, max(date) AS last_date
FROM {{fact_entries}}
WHERE metric IS NOT NULL
GROUP BY ALL

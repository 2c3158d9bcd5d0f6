SELECT symbol, count(*) AS n_facts, count(DISTINCT metric_type)::INTEGER AS n_metric_types,
    min(date) AS first_date, max(date) AS last_date
FROM {{fact_rows}}
GROUP BY ALL

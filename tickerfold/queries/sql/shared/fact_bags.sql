SELECT * EXCLUDE (metric, value), count(metric)::INTEGER AS n_metrics,
    map_from_entries(list((metric, value)) FILTER (metric IS NOT NULL)) AS bag
FROM {{fact_entries}}
GROUP BY ALL

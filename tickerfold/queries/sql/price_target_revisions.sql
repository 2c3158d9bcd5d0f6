SELECT ingest_seq, symbol, analyst_name, published_date, adj_price_target,
    lag(adj_price_target) OVER w AS previous_target,
    (day - lag(day) OVER w)::INTEGER AS days_since, (adj_price_target - previous_target) / previous_target AS change,
    coalesce(['cut', 'repeat', 'raise'][sign(adj_price_target - previous_target) + 2], 'initiate') AS action
FROM {{calls}}
WINDOW w AS (PARTITION BY symbol, analyst_name ORDER BY published_date, ingest_seq)

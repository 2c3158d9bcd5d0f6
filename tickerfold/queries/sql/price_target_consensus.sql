WITH standing AS (
    SELECT * FROM {{calls}} WHERE day BETWEEN '2024-07-01' AND '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY symbol, analyst_name ORDER BY published_date DESC, ingest_seq DESC) = 1
)
SELECT symbol, count(*) AS n_analysts, min(adj_price_target) AS low_target, avg(adj_price_target) AS mean_target,
    median(adj_price_target) AS median_target, max(adj_price_target) AS high_target, avg(bullish) AS bullish_share
FROM standing
GROUP BY ALL

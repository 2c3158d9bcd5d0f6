WITH live AS (
    SELECT *, last_day(day + to_months(unnest([0, 1, 2]))) AS month_end FROM {{calls}}
), standing AS (
    SELECT * FROM live
    QUALIFY row_number() OVER (
        PARTITION BY symbol, month_end, analyst_name ORDER BY published_date DESC, ingest_seq DESC
    ) = 1
)
SELECT symbol, month_end, count(*) AS n_analysts, min(adj_price_target) AS low_target,
    avg(adj_price_target) AS mean_target, max(adj_price_target) AS high_target
FROM standing
GROUP BY ALL

WITH scored AS (
    SELECT c.ingest_seq, analyst_name, adj_price_target, arg_min(v.stockprice, v.date) AS realised
    FROM {{calls}} c
    LEFT JOIN {{kept enterprise_values}} v
        ON v.symbol = c.symbol AND v.stockprice > 0 AND v.date BETWEEN c.day + 365 AND c.day + 455
    GROUP BY ALL
)
SELECT analyst_name, count(*) AS n_targets, count(realised) AS n_scored,
    avg(abs(adj_price_target - realised) / realised) AS mean_error,
    avg((realised >= adj_price_target)::INTEGER) AS reached_share
FROM scored
GROUP BY ALL

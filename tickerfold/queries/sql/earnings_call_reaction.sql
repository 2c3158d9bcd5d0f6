WITH calls AS (
    SELECT DISTINCT symbol, date FROM company_texts
    WHERE data_source = 'earning_call_transcript' AND symbol IS NOT NULL AND date IS NOT NULL
)
SELECT c.symbol, c.date, count(*) FILTER (day < date) AS n_before, count(*) FILTER (day >= date) AS n_after,
    avg(adj_price_target) FILTER (day < date) AS mean_before, avg(adj_price_target) FILTER (day >= date) AS mean_after,
    mean_after / mean_before AS target_ratio
FROM calls c
LEFT JOIN {{targets}} t ON t.symbol = c.symbol AND adj_price_target > 0 AND day BETWEEN date - 30 AND date + 7
GROUP BY c.symbol, c.date

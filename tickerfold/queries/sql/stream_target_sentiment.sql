SELECT symbol, date_trunc('week', day)::DATE AS week_start, count(*) AS n_targets, sum(bullish)::BIGINT AS n_bullish,
    min(price_target) AS low_target, max(price_target) AS high_target
FROM {{targets}}
WHERE day IS NOT NULL
GROUP BY ALL

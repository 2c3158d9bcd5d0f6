-- Each price target once.
SELECT *, (published_date AT TIME ZONE 'UTC')::DATE AS day,
    coalesce(price_target >= price_when_posted, false)::INTEGER AS bullish,
    count(*) OVER copies - 1 AS n_removed
FROM {{finite price_targets}}
WHERE symbol IS NOT NULL
WINDOW copies AS (PARTITION BY symbol, published_date, coalesce(analyst_name, ''), price_target)
QUALIFY row_number() OVER (copies ORDER BY ingest_seq) = 1

SELECT symbol, n_processed, count(*) FILTER (is_new) AS n_inserted, n_processed - n_inserted AS n_skipped
FROM (SELECT symbol, count(*) AS n_processed FROM {{fetched_targets}} GROUP BY ALL)
JOIN {{refresh_price_targets}} USING (symbol)
GROUP BY symbol, n_processed

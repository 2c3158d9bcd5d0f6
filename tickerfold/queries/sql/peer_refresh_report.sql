WITH offered AS (
    SELECT r.symbol, count(record) AS n_processed
    FROM {{responses}} r LEFT JOIN {{records}} USING (response_id)
    WHERE r.data_source = 'stock_peers' AND r.usable
    GROUP BY ALL
)
SELECT symbol, n_processed, count(*) FILTER (action = 'inserted') AS n_inserted,
    count(*) FILTER (action = 'updated') AS n_updated, n_processed - n_inserted - n_updated AS n_skipped
FROM offered LEFT JOIN {{refresh_peers}} USING (symbol)
GROUP BY symbol, n_processed

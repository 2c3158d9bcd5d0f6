WITH lists AS (
    SELECT response_id, r.symbol, fetched_at, coalesce(list(DISTINCT peer_symbol) FILTER (position >= 0), []) AS peers
    FROM {{responses}} r LEFT JOIN {{listings}} USING (response_id)
    WHERE data_source = 'stock_peers' AND usable
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(peers) OVER (PARTITION BY symbol ORDER BY response_id), stored, []) AS earlier
    FROM lists LEFT JOIN (SELECT symbol, list(peer_symbol) AS stored FROM stock_peers GROUP BY ALL) USING (symbol)
)
SELECT response_id, peer_symbol, symbol, fetched_at, if(peer_symbol IN peers, 'added', 'removed') AS change
FROM (SELECT *, unnest(list_distinct(peers || earlier)) AS peer_symbol FROM compared)
WHERE (peer_symbol IN peers) <> (peer_symbol IN earlier)

WITH margins AS (
    SELECT symbol, metric, value
    FROM (UNPIVOT {{latest financial_ratios}} ON COLUMNS('margin$') INTO NAME metric VALUE value)
    WHERE date IS NOT NULL
)
SELECT own.symbol, own.metric, own.value, count(*) AS n_peers, min(peer.value) AS peer_min,
    median(peer.value) AS peer_median, max(peer.value) AS peer_max,
    1 + count(*) FILTER (peer.value > own.value) AS peer_rank
FROM {{links}} l
JOIN margins own ON own.symbol = l.symbol
JOIN margins peer ON peer.symbol = l.peer_symbol AND peer.metric = own.metric
GROUP BY own.symbol, own.metric, own.value

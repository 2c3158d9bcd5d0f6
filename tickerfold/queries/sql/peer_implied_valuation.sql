WITH figures AS (
    SELECT *
    FROM (
        SELECT symbol, arg_max(ttm_revenue, date) AS ttm_revenue FROM {{trailing_twelve_months}}
        WHERE ttm_revenue > 0 GROUP BY ALL
    )
    LEFT JOIN (
        SELECT symbol, arg_max(enterprisevalue, date) AS enterprisevalue FROM {{dated enterprise_values}}
        WHERE enterprisevalue > 0 GROUP BY ALL
    ) USING (symbol)
)
SELECT own.symbol, own.ttm_revenue, count(*) AS n_peers,
    median(peer.enterprisevalue / peer.ttm_revenue) AS peer_multiple,
    peer_multiple * own.ttm_revenue AS implied_value, own.enterprisevalue
FROM {{links}} l
JOIN figures own ON own.symbol = l.symbol
JOIN figures peer ON peer.symbol = l.peer_symbol AND peer.enterprisevalue IS NOT NULL
GROUP BY own.symbol, own.ttm_revenue, own.enterprisevalue

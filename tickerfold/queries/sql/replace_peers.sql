WITH newest AS (
    SELECT symbol, max(response_id) AS response_id FROM {{responses}}
    WHERE data_source = 'stock_peers' AND usable GROUP BY ALL
)
SELECT symbol, peer_symbol, company_name, updated_at, false AS refreshed
FROM {{edges}} ANTI JOIN newest USING (symbol)
UNION ALL
SELECT symbol, peer_symbol, company_name, updated_at, true FROM {{listings}} SEMI JOIN newest USING (response_id)
QUALIFY row_number() OVER (PARTITION BY symbol, peer_symbol ORDER BY position DESC) = 1

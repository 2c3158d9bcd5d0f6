SELECT symbol, record ->> 'symbol' AS peer_symbol, record ->> 'companyName' AS company_name,
    fetched_at AS updated_at, response_id, position
FROM {{records}}
WHERE data_source = 'stock_peers' AND peer_symbol <> symbol

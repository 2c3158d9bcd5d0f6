SELECT symbol, peer_symbol, row_number() OVER (PARTITION BY symbol ORDER BY peer_symbol)::INTEGER AS position,
    company_name, updated_at, coalesce(strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d'), 'N/A') AS updated_text
FROM stock_peers

SELECT peer_symbol, count(DISTINCT p.symbol) AS n_subjects
FROM stock_peers p ANTI JOIN financial_ratios r ON r.symbol = peer_symbol
GROUP BY ALL

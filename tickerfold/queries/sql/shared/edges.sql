SELECT * FROM stock_peers QUALIFY row_number() OVER (PARTITION BY symbol, peer_symbol ORDER BY id DESC) = 1

SELECT DISTINCT symbol, peer_symbol FROM stock_peers WHERE symbol <> peer_symbol

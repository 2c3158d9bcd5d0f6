SELECT ingest_seq, symbol, published_date, analyst_name, price_target, analyst_company, n_removed FROM {{targets}}

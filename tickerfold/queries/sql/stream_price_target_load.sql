SELECT symbol, published_date, coalesce(analyst_name, '') AS analyst_name, price_target, ingest_seq, price_when_posted,
    coalesce(analyst_company, '') AS analyst_company, bullish
FROM {{targets}}

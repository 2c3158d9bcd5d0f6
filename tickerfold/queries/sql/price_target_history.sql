SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY published_date DESC NULLS FIRST, ingest_seq) AS position,
    published_date, news_title, coalesce(analyst_name, '') AS analyst_name, price_target, price_when_posted,
    coalesce(analyst_company, '') AS analyst_company
FROM {{targets}}

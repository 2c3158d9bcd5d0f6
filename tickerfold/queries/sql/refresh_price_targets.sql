SELECT symbol, published_date, coalesce(analyst_name, '') AS analyst_name, price_target, adj_price_target,
    price_when_posted, coalesce(analyst_company, '') AS analyst_company, news_url, news_title, news_publisher,
    coalesce(news_base_url, '') AS news_base_url,
    coalesce(price_target >= price_when_posted, false)::INTEGER AS bullish,
    ingest_seq IS NULL AS is_new
FROM (FROM {{finite price_targets}} UNION ALL BY NAME FROM {{fetched_targets}})
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, published_date, coalesce(analyst_name, ''), price_target
    ORDER BY ingest_seq NULLS LAST, response_id, position
) = 1

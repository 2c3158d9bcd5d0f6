SELECT ingest_seq, news_date, symbol, published_date, price_target, (day - news_date)::INTEGER AS lag_days
FROM {{targets}}
JOIN (
    SELECT DISTINCT symbol, coalesce(publisheddate, date) AS news_date FROM company_texts
    WHERE data_source = 'news_press_releases'
) USING (symbol)
WHERE lag_days BETWEEN 0 AND 2

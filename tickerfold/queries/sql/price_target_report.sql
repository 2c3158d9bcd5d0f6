WITH rounded AS (
    SELECT *, list_transform(
        [price_target, price_when_posted],
        lambda v: coalesce(if(v < 0, '$-', '$') || round(abs(v)::VARCHAR::DECIMAL(38, 20), 2), 'N/A')
    ) AS texts
    FROM {{targets}}
)
SELECT ingest_seq, symbol, coalesce(day::VARCHAR, 'N/A') AS date_text,
    coalesce(nullif(analyst_name, ''), 'N/A') AS analyst, coalesce(nullif(analyst_company, ''), 'N/A') AS company,
    texts[1] AS target_text, texts[2] AS posted_text, coalesce(nullif(news_title, ''), 'N/A') AS title
FROM rounded

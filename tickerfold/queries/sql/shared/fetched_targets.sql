WITH text AS (
    SELECT response_id, position, record,
        regexp_extract(
            record ->> 'publishedDate', '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:[\d.]+)?)?(Z|[+-]\d\d(?::?\d\d)?)?$',
            ['day', 'time', 'seconds', 'zone']
        ) AS published,
        list_transform(
            record ->> ['priceTarget', 'adjPriceTarget', 'priceWhenPosted'],
            lambda v: CASE WHEN regexp_full_match(v, '[-+.\deE]+') AND isfinite(try_cast(v AS DOUBLE))
                THEN v::DOUBLE END
        ) AS prices
    FROM {{records}} WHERE data_source = 'price_target_news'
)
SELECT response_id, position, record ->> 'symbol' AS symbol,
    CASE WHEN published.day >= '0001' THEN try_cast(concat(
        published.day, ' ', coalesce(nullif(published.time, ''), '00:00'),
        coalesce(nullif(published.seconds, ''), ':00'), coalesce(nullif(published.zone, ''), 'Z')
    ) AS TIMESTAMPTZ) END AS published_date,
    record ->> 'analystName' AS analyst_name, record ->> 'analystCompany' AS analyst_company,
    prices[1] AS price_target, prices[2] AS adj_price_target, prices[3] AS price_when_posted,
    record ->> 'newsURL' AS news_url, record ->> 'newsTitle' AS news_title,
    record ->> 'newsPublisher' AS news_publisher, record ->> 'newsBaseURL' AS news_base_url
FROM text

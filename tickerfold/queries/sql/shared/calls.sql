SELECT * FROM {{targets}} WHERE published_date IS NOT NULL AND analyst_name <> '' AND adj_price_target > 0

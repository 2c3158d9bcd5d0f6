SELECT concat_ws('_', data_source, symbol, 'Y' || nullif(year, 0), 'Q' || nullif(quarter, 0), nullif(period, ''))
        || '.json' AS archive_name,
    data_source, symbol, response_id, len(elements)::INTEGER AS n_elements
FROM {{responses}}
WHERE usable AND try_cast(body AS DOUBLE) IS DISTINCT FROM 0
    AND NOT regexp_full_match(body, '\s*(null|false|""|\[\s*\]|\{\s*\})\s*')
QUALIFY row_number() OVER (PARTITION BY archive_name ORDER BY response_id DESC) = 1

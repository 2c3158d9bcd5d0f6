WITH traced AS (
    SELECT response_id, position::INTEGER AS position, data_source,
        if(bool_or(json_exists(record, 'symbol')) OVER response, record ->> 'symbol', symbol) AS symbol,
        if(bool_or(json_exists(record, 'year')) OVER response, try_cast(record ->> 'year' AS DOUBLE), year) AS year,
        if(bool_or(json_exists(record, 'quarter')) OVER response, try_cast(record ->> 'quarter' AS DOUBLE), quarter)
            AS quarter,
        if(bool_or(json_exists(record, 'period')) OVER response, record ->> 'period', period) AS period,
        record ->> 'date' AS date, list_unique(json_keys(record))::INTEGER AS n_fields
    FROM {{records}}
    WINDOW response AS (PARTITION BY response_id)
)
SELECT * REPLACE (
    if(year = floor(year), try_cast(year AS INTEGER), NULL) AS year,
    if(quarter = floor(quarter), try_cast(quarter AS INTEGER), NULL) AS quarter,
    CASE WHEN regexp_matches(date, '^0000|/0000$') THEN NULL
        WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') THEN try_strptime(date[:10], '%Y-%m-%d')
        WHEN regexp_full_match(date, '\d\d/\d\d/\d{4}') THEN try_strptime(date, '%m/%d/%Y') END::DATE AS date
)
FROM traced

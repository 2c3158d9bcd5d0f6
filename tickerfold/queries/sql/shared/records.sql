SELECT * FROM (
    SELECT * EXCLUDE (body, elements), unnest(elements) AS record, generate_subscripts(elements, 1) - 1 AS position
    FROM {{responses}}
)
WHERE json_type(record) = 'OBJECT' AND len(json_keys(record)) > 0

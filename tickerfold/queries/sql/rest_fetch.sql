SELECT p.symbol, request_seq, p.data_source, response_id, status,
    CASE WHEN response_id IS NULL THEN 'missing' WHEN status IS DISTINCT FROM 200 THEN 'failed'
        WHEN usable THEN 'ok' ELSE 'malformed' END AS outcome,
    if(usable, body, NULL) AS body
FROM {{request_plan}} p
LEFT JOIN {{answers}} a ON a.symbol = p.symbol AND a.data_source = p.data_source
    AND (a.year, a.quarter, a.period) IS NOT DISTINCT FROM (p.year, p.quarter, p.period)

SELECT p.* EXCLUDE (params), count(response_id) AS attempts, arg_max_null(status, response_id) AS last_status,
    arg_max(fetched_at, response_id) AS last_attempt_at
FROM {{request_plan}} p
LEFT JOIN {{responses}} a ON a.symbol = p.symbol AND a.data_source = p.data_source
    AND (a.year, a.quarter, a.period) IS NOT DISTINCT FROM (p.year, p.quarter, p.period)
GROUP BY ALL
HAVING count(*) FILTER (usable) = 0

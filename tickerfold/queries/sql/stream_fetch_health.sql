SELECT data_source, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS n_requests, count(n) AS n_ok, count(*) FILTER (usable AND n IS NULL) AS n_empty,
    count(*) FILTER (status = 200 AND NOT usable) AS n_malformed, count(*) FILTER (status = 429) AS n_rate_limited,
    count(*) FILTER (status IS NULL OR status NOT IN (200, 429)) AS n_failed, coalesce(sum(n), 0)::BIGINT AS n_records
FROM {{responses}} LEFT JOIN (SELECT response_id, count(*) AS n FROM {{records}} GROUP BY ALL) USING (response_id)
GROUP BY ALL

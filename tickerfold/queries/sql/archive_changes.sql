WITH first_run AS (
    WITH api_responses AS (FROM main.api_responses WHERE fetched_at < '2025-06-16 00:00:00Z') FROM {{raw_json_archive}}
), second_run AS (
    WITH api_responses AS (FROM main.api_responses WHERE fetched_at >= '2025-06-16 00:00:00Z') FROM {{raw_json_archive}}
), entries AS (
    FROM (FROM first_run UNION ALL FROM second_run)
    QUALIFY row_number() OVER (PARTITION BY archive_name ORDER BY response_id DESC) = 1
)
SELECT archive_name, e.data_source, e.symbol, e.response_id, f.response_id AS earlier_response_id,
    CASE WHEN f.response_id IS NULL THEN 'inserted' WHEN f.response_id < e.response_id THEN 'replaced' ELSE 'kept'
    END AS action
FROM entries e LEFT JOIN first_run f USING (archive_name)

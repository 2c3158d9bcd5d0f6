-- The fetch log with the elements of each usable body; a body that is no array is its own only element.
SELECT *, coalesce(status = 200 AND json_valid(body), false) AS usable,
    CASE WHEN NOT usable THEN [] WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
        ELSE [body::JSON] END AS elements
FROM api_responses

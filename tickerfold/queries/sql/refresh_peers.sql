WITH fetched AS (
    SELECT * FROM {{listings}}
    QUALIFY row_number() OVER (PARTITION BY symbol, peer_symbol ORDER BY response_id DESC, position DESC) = 1
)
SELECT symbol, peer_symbol, if(response_id IS NULL, s.company_name, f.company_name) AS company_name,
    coalesce(f.updated_at, s.updated_at) AS updated_at,
    CASE WHEN id IS NULL THEN 'inserted' WHEN response_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM {{edges}} s FULL JOIN fetched f USING (symbol, peer_symbol)

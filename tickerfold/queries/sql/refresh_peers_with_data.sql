WITH peers AS (
    SELECT peer_symbol, count(DISTINCT symbol) AS n_subjects FROM {{listings}} GROUP BY ALL
), wanted AS (
    SELECT *, unnest(['annual', 'quarter']) AS period FROM (
        SELECT *, unnest(['income_statement', 'balance_sheet_statement', 'cash_flow_statement', 'ratios'])
            AS data_source
        FROM peers
    )
)
SELECT peer_symbol, w.data_source, w.period, n_subjects, response_id, a.status, count(record) AS n_staged
FROM wanted w
LEFT JOIN {{answers}} a ON a.symbol = peer_symbol AND a.data_source = w.data_source AND a.period = w.period
    AND a.year IS NULL AND a.quarter IS NULL
LEFT JOIN {{records}} USING (response_id)
GROUP BY ALL

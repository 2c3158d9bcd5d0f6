WITH fields AS (
    SELECT *, translate(lower(spelling), ' -', '__') AS field FROM (
        SELECT data_source, response_id, position, fetched_at, unnest(json_keys(record)) AS spelling,
            unnest(json_type(record, '$.*')) AS kind
        FROM {{records}}
    )
), landed (data_source, table_name) AS (
    VALUES ('income_statement', 'income_statements'), ('balance_sheet_statement', 'balance_sheets'),
        ('cash_flow_statement', 'cash_flow_statements'), ('ratios', 'financial_ratios'),
        ('analyst_estimates', 'analyst_estimates'), ('enterprise_values', 'enterprise_values'),
        ('dcf', 'discounted_cash_flow')
), stored AS (
    SELECT data_source, list(column_name) AS names FROM landed JOIN information_schema.columns USING (table_name)
    WHERE column_name NOT IN ('ingest_seq', 'fetched_at') GROUP BY ALL
)
SELECT data_source, field, count(DISTINCT (response_id, position)) AS n_records,
    n_records - count(DISTINCT (response_id, position)) FILTER (kind <> 'NULL') AS n_null,
    count(DISTINCT spelling) AS n_spellings, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    NOT bool_or(field IN names) AS dropped
FROM fields JOIN stored USING (data_source)
GROUP BY data_source, field

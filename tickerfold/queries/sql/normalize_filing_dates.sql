SELECT table_name, ingest_seq, symbol, date, filed.day AS fillingdate, accepted.day AS accepteddate,
    (filed.day - date)::INTEGER AS filing_lag_days,
    ((fetched_at AT TIME ZONE 'UTC')::DATE - filed.day)::INTEGER AS arrival_lag_days
FROM (
    SELECT 'income_statements' AS table_name, * FROM income_statements
    UNION ALL BY NAME SELECT 'balance_sheets' AS table_name, * FROM balance_sheets
    UNION ALL BY NAME SELECT 'cash_flow_statements' AS table_name, * FROM cash_flow_statements
) s
LEFT JOIN {{days}} filed ON filed.text = s.fillingdate
LEFT JOIN {{days}} accepted ON accepted.text = s.accepteddate

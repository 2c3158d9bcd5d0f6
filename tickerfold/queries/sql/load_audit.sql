WITH landed AS (
    SELECT 'income_statements' AS table_name, symbol, date, fetched_at, ingest_seq FROM income_statements
    UNION ALL SELECT 'balance_sheets', symbol, date, fetched_at, ingest_seq FROM balance_sheets
    UNION ALL SELECT 'cash_flow_statements', symbol, date, fetched_at, ingest_seq FROM cash_flow_statements
    UNION ALL SELECT 'financial_ratios', symbol, date, fetched_at, ingest_seq FROM financial_ratios
    UNION ALL SELECT 'analyst_estimates', symbol, date, fetched_at, ingest_seq FROM analyst_estimates
    UNION ALL SELECT 'enterprise_values', symbol, date, fetched_at, ingest_seq FROM enterprise_values
), judged AS (
    SELECT table_name, (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date, CASE
        WHEN symbol IS NULL THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY table_name, symbol, date ORDER BY run_date, ingest_seq) = 1 THEN 'inserted'
        WHEN rank() OVER (PARTITION BY table_name, symbol, date ORDER BY run_date) = 1 THEN 'in_batch'
        ELSE 'stored' END AS fate
    FROM landed
)
SELECT table_name, run_date, count(*) AS n_processed, count(*) FILTER (fate = 'inserted') AS n_inserted,
    count(*) FILTER (fate = 'in_batch') AS n_skipped_in_batch, count(*) FILTER (fate = 'stored') AS n_skipped_stored,
    count(*) FILTER (fate = 'rejected') AS n_rejected,
    (sum(n_inserted) OVER (PARTITION BY table_name ORDER BY run_date))::BIGINT AS n_rows_after
FROM judged
GROUP BY table_name, run_date

WITH covered AS (
    SELECT DISTINCT table_name, symbol, date_trunc('quarter', date)::DATE AS start FROM (
        SELECT 'income_statements' AS table_name, symbol, date FROM income_statements
        UNION ALL SELECT 'balance_sheets', symbol, date FROM balance_sheets
        UNION ALL SELECT 'cash_flow_statements', symbol, date FROM cash_flow_statements
        UNION ALL SELECT 'financial_ratios', symbol, date FROM financial_ratios
    ) WHERE symbol IS NOT NULL AND date IS NOT NULL
)
SELECT table_name, symbol, (start + INTERVAL 3 MONTH)::DATE AS gap_start,
    lead(start) OVER (PARTITION BY table_name, symbol ORDER BY start) - 1 AS gap_end,
    date_diff('quarter', start, gap_end)::INTEGER AS n_quarters
FROM covered
QUALIFY n_quarters > 0

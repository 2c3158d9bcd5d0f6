WITH counts AS (
    SELECT *, count(*) AS n_rows FROM (
        SELECT 'income_statements' AS table_name, symbol FROM income_statements
        UNION ALL SELECT 'balance_sheets', symbol FROM balance_sheets
        UNION ALL SELECT 'cash_flow_statements', symbol FROM cash_flow_statements
        UNION ALL SELECT 'financial_ratios', symbol FROM financial_ratios
        UNION ALL SELECT 'analyst_estimates', symbol FROM analyst_estimates
        UNION ALL SELECT 'enterprise_values', symbol FROM enterprise_values
        UNION ALL SELECT 'discounted_cash_flow', symbol FROM discounted_cash_flow
        UNION ALL SELECT 'company_texts', symbol FROM company_texts
        UNION ALL SELECT 'price_targets', symbol FROM price_targets
    ) GROUP BY ALL
)
SELECT odd.*, coalesce(usual.n_rows, 0) AS n_standard_rows
FROM (SELECT *, upper(regexp_replace(symbol, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')) AS standard FROM counts) odd
LEFT JOIN counts usual ON usual.table_name = odd.table_name AND usual.symbol = standard
WHERE odd.symbol <> standard

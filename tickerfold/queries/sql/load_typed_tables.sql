WITH offered (table_name, symbol, key) AS (
    SELECT 'income_statements', symbol, json_array(date) FROM income_statements
    UNION ALL SELECT 'balance_sheets', symbol, json_array(date) FROM balance_sheets
    UNION ALL SELECT 'cash_flow_statements', symbol, json_array(date) FROM cash_flow_statements
    UNION ALL SELECT 'financial_ratios', symbol, json_array(date) FROM financial_ratios
    UNION ALL SELECT 'analyst_estimates', symbol, json_array(date) FROM analyst_estimates
    UNION ALL SELECT 'enterprise_values', symbol, json_array(date) FROM enterprise_values
    UNION ALL SELECT 'discounted_cash_flow', symbol, json_array(year, coalesce(date::VARCHAR, year || '-12-31'))
    FROM discounted_cash_flow
    UNION ALL SELECT 'earnings_transcripts', symbol, json_array(date)
    FROM company_texts WHERE data_source = 'earning_call_transcript'
    UNION ALL SELECT 'company_news', symbol, json_array(date, publisheddate, url)
    FROM company_texts WHERE data_source = 'news_press_releases'
    UNION ALL SELECT 'price_targets', symbol, json_array(published_date, coalesce(analyst_name, ''), price_target + 0)
    FROM {{finite price_targets}}
), declared AS (
    SELECT unnest([
        'income_statements', 'balance_sheets', 'cash_flow_statements', 'financial_ratios', 'analyst_estimates',
        'enterprise_values', 'discounted_cash_flow', 'earnings_transcripts', 'company_news', 'price_targets'
    ]) AS table_name
)
SELECT table_name, count(key) AS n_input, n_input - count(symbol) AS n_rejected,
    count(symbol) - count(DISTINCT (symbol, key)) FILTER (symbol IS NOT NULL) AS n_skipped,
    n_input - n_rejected - n_skipped AS n_rows
FROM declared LEFT JOIN offered USING (table_name)
GROUP BY table_name

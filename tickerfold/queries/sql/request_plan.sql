WITH grid (step, data_source, year, quarter, period, fixed) AS (
    SELECT 1, 'earning_call_transcript', 2024 + n // 4, 1 + n % 4, NULL, NULL FROM range(8) t(n)
    UNION ALL SELECT 2, 'income_statement', n, NULL, 'quarter', 'limit=400' FROM range(2020, 2026) t(n)
    UNION ALL SELECT 3, 'balance_sheet_statement', n, NULL, 'quarter', 'limit=400' FROM range(2020, 2026) t(n)
    UNION ALL SELECT 4, 'cash_flow_statement', n, NULL, 'quarter', 'limit=400' FROM range(2020, 2026) t(n)
    UNION ALL VALUES
        (5, 'enterprise_values', NULL, NULL, NULL, NULL),
        (6, 'dcf', NULL, NULL, NULL, NULL),
        (7, 'ratios', NULL, NULL, 'annual', NULL),
        (8, 'ratios', NULL, NULL, 'quarter', NULL),
        (9, 'analyst_estimates', NULL, NULL, NULL, 'limit=10&page=0&period=annual'),
        (10, 'news_press_releases', NULL, NULL, NULL, NULL),
        (11, 'price_target_news', NULL, NULL, NULL, 'limit=5&page=0')
), planned AS (
    SELECT symbol, unnest((SELECT list(grid) FROM grid), recursive := true)
    FROM (SELECT DISTINCT symbol FROM api_responses)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY step, year, quarter)::INTEGER AS request_seq,
    data_source,
    year::INTEGER AS year, quarter::INTEGER AS quarter, period,
    concat_ws('&', fixed, 'period=' || period, 'quarter=' || quarter,
        if(data_source = 'news_press_releases', 'symbols=', 'symbol=') || symbol, 'year=' || year) AS params
FROM planned

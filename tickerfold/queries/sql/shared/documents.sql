WITH texts AS (
    SELECT 'transcript' AS metric_type, * REPLACE (coalesce(date, DATE '2025-06-30') AS date)
    FROM company_texts WHERE data_source = 'earning_call_transcript'
    UNION ALL
    SELECT 'news', * REPLACE (coalesce(publisheddate, date, DATE '2025-06-30') AS date, summary AS content)
    FROM company_texts WHERE data_source = 'news_press_releases'
)
SELECT * REPLACE (coalesce(fiscalyear, year(date))::INTEGER AS fiscalyear),
    try_cast(regexp_extract(period, '^Q([0-9])', 1) AS INTEGER) AS fiscalquarter
FROM texts
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date, metric_type ORDER BY ingest_seq) = 1

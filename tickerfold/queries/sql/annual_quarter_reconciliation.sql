WITH periods AS (
    SELECT * FROM {{finite income_statements}}
    WHERE symbol IS NOT NULL AND fiscalyear IS NOT NULL AND period IN ('FY', 'Q1', 'Q2', 'Q3', 'Q4')
    QUALIFY row_number() OVER (PARTITION BY symbol, fiscalyear, period ORDER BY ingest_seq) = 1
), years AS (
    SELECT a.symbol, a.fiscalyear, a.revenue AS annual_revenue, count(q.revenue)::INTEGER AS n_quarters,
        sum(q.revenue) AS quarter_sum
    FROM periods a LEFT JOIN periods q ON q.symbol = a.symbol AND q.fiscalyear = a.fiscalyear AND q.period <> 'FY'
    WHERE a.period = 'FY'
    GROUP BY ALL
)
SELECT *, CASE
    WHEN annual_revenue IS NULL OR n_quarters < 4 THEN 'incomplete'
    WHEN abs(annual_revenue - quarter_sum) > 0.01 * greatest(abs(annual_revenue), abs(quarter_sum)) THEN 'mismatch'
    ELSE 'ok' END AS status
FROM years

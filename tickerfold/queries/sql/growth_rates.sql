WITH quarters AS (FROM {{quarterly_income}}), paired AS (
    SELECT q.symbol, q.date, q.revenue, q.netincome,
        arg_max_null(p.revenue, p.date) FILTER (q.date - p.date BETWEEN 75 AND 105) AS quarter_revenue,
        arg_max_null(p.revenue, p.date) FILTER (q.date - p.date BETWEEN 350 AND 380) AS year_revenue,
        arg_max_null(p.netincome, p.date) FILTER (q.date - p.date BETWEEN 350 AND 380) AS year_netincome
    FROM quarters q JOIN quarters p USING (symbol)
    GROUP BY ALL
)
SELECT symbol, date, revenue, (revenue - quarter_revenue) / nullif(abs(quarter_revenue), 0) AS revenue_qoq,
    (revenue - year_revenue) / nullif(abs(year_revenue), 0) AS revenue_yoy,
    (netincome - year_netincome) / nullif(abs(year_netincome), 0) AS netincome_yoy
FROM paired

WITH points AS (
    SELECT symbol, date, period, revenue, coalesce(i.netincome, c.netincome) AS netincome, ebitda
    FROM (FROM {{dated income_statements}} WHERE coalesce(fiscalyear, year(date)) BETWEEN 2019 AND 2021) i
    FULL JOIN (FROM {{dated cash_flow_statements}} WHERE coalesce(fiscalyear, year(date)) BETWEEN 2019 AND 2021) c
        USING (symbol, date, period)
)
SELECT symbol, date, period, row_number() OVER (PARTITION BY symbol ORDER BY date, period)::INTEGER AS position,
    revenue, netincome, ebitda
FROM points
WHERE regexp_matches(period, '^Q[0-9]') AND coalesce(revenue, netincome, ebitda) IS NOT NULL

-- The best-dated enterprise value and cash-flow model for every reporting date.
WITH reports AS (
    SELECT symbol, date FROM income_statements UNION SELECT symbol, date FROM balance_sheets
    UNION SELECT symbol, date FROM cash_flow_statements UNION SELECT symbol, date FROM financial_ratios
), market AS (
    SELECT r.symbol, r.date, v.date AS ev_date, enterprisevalue, numberofshares, addtotaldebt, marketcapitalization,
        stockprice, CASE WHEN v.date = r.date THEN 'exact' WHEN month(v.date) = month(r.date) THEN 'month'
            ELSE 'year' END AS ev_tier
    FROM reports r JOIN {{dated enterprise_values}} v ON v.symbol = r.symbol AND year(v.date) = year(r.date)
    QUALIFY row_number() OVER (PARTITION BY r.symbol, r.date ORDER BY ev_tier, abs(v.date - r.date), v.date) = 1
), modelled AS (
    SELECT r.symbol, r.date, v.date AS dcf_date, dilutedsharesoutstanding,
        CASE WHEN v.date = r.date THEN 'exact' WHEN month(v.date) = month(r.date) THEN 'month'
            ELSE 'year' END AS dcf_tier
    FROM reports r JOIN {{kept_models}} v ON v.symbol = r.symbol AND year(v.date) = year(r.date)
    QUALIFY row_number() OVER (PARTITION BY r.symbol, r.date ORDER BY dcf_tier, abs(v.date - r.date), v.date) = 1
)
SELECT * FROM market FULL JOIN modelled USING (symbol, date)

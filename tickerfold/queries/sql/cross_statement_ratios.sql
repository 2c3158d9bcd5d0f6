WITH combined AS (
    SELECT symbol, date, revenue, operatingincome, ebitda, nullif(interestexpense, 0) AS interest, capitalexpenditure,
        freecashflow, totalstockholdersequity, coalesce(i.netincome, c.netincome) AS netincome,
        numberofshares, dilutedsharesoutstanding, stockprice, marketcapitalization,
        coalesce(enterprisevalue, ebitda * enterprisevalueoverebitda) AS ev, coalesce(addtotaldebt, totaldebt) AS debt
    FROM {{dated income_statements}} i
    FULL JOIN {{dated balance_sheets}} USING (symbol, date)
    FULL JOIN {{dated cash_flow_statements}} c USING (symbol, date)
    FULL JOIN {{dated financial_ratios}} USING (symbol, date)
    LEFT JOIN {{valuations}} USING (symbol, date)
)
SELECT symbol, date, revenue AS sales, numberofshares, dilutedsharesoutstanding,
    ev / nullif(revenue, 0) AS ev_sales_ratio, ev / nullif(operatingincome, 0) AS ev_ebit_ratio,
    ebitda / interest AS ebitda_interestexpense_ratio, operatingincome / interest AS ebit_interestexpense_ratio,
    (ebitda - abs(capitalexpenditure)) / interest AS ebitdalesscapex_interestexpense_ratio,
    debt / nullif(ev, 0) AS totaldebt_ev_ratio, debt / nullif(totalstockholdersequity, 0) AS debt_to_equity_ratio,
    stockprice / nullif(netincome, 0) AS pe_ratio, freecashflow AS free_cash_flow,
    freecashflow / nullif(marketcapitalization, 0) AS fcf_yield
FROM combined

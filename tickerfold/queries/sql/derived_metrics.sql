WITH statements AS (
    SELECT 'income' AS metric_type, * FROM {{dated income_statements}}
    UNION ALL BY NAME SELECT 'balance' AS metric_type, * FROM {{dated balance_sheets}}
    UNION ALL BY NAME SELECT 'cash_flow' AS metric_type, * FROM {{dated cash_flow_statements}}
    UNION ALL BY NAME SELECT 'ratio' AS metric_type, * FROM {{dated financial_ratios}}
), wide AS (
    SELECT symbol, date, metric_type, numberofshares, dilutedsharesoutstanding, revenue AS sales,
        freecashflow AS free_cash_flow, enterprisevalue / nullif(revenue, 0) AS ev_sales_ratio,
        enterprisevalue / nullif(operatingincome, 0) AS ev_ebit_ratio,
        ebitda / nullif(interestexpense, 0) AS ebitda_interestexpense_ratio,
        operatingincome / nullif(interestexpense, 0) AS ebit_interestexpense_ratio,
        coalesce(addtotaldebt, totaldebt) / nullif(enterprisevalue, 0) AS totaldebt_ev_ratio,
        coalesce(addtotaldebt, totaldebt) / nullif(totalstockholdersequity, 0) AS debt_to_equity_ratio,
        freecashflow / nullif(marketcapitalization, 0) AS fcf_yield
    FROM statements LEFT JOIN {{valuations}} USING (symbol, date)
)
UNPIVOT wide ON COLUMNS(* EXCLUDE (symbol, date, metric_type)) INTO NAME metric VALUE value

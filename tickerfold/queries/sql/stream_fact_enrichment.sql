SELECT symbol, date, ingest_seq, if(date IS NULL, NULL, revenue) AS sales, numberofshares, dilutedsharesoutstanding,
    enterprisevalue / nullif(revenue, 0) AS ev_sales_ratio,
    enterprisevalue / nullif(operatingincome, 0) AS ev_ebit_ratio,
    if(date IS NULL, NULL, ebitda / nullif(interestexpense, 0)) AS ebitda_interestexpense_ratio,
    if(date IS NULL, NULL, operatingincome / nullif(interestexpense, 0)) AS ebit_interestexpense_ratio,
    addtotaldebt / nullif(enterprisevalue, 0) AS totaldebt_ev_ratio
FROM {{kept income_statements}} LEFT JOIN {{valuations}} USING (symbol, date)

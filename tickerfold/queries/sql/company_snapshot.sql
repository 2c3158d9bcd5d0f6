SELECT symbol, i.date AS income_date, revenue, i.netincome, totaldebt, totalstockholdersequity, freecashflow,
    v.date AS valuation_date, stockprice, enterprisevalue, mean_target, coalesce(n_peers, 0) AS n_peers
FROM (FROM {{latest income_statements}} WHERE date IS NOT NULL) i
FULL JOIN (FROM {{latest balance_sheets}} WHERE date IS NOT NULL) USING (symbol)
FULL JOIN (FROM {{latest cash_flow_statements}} WHERE date IS NOT NULL) USING (symbol)
FULL JOIN (FROM {{latest enterprise_values}} WHERE date IS NOT NULL) v USING (symbol)
LEFT JOIN {{price_target_consensus}} USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS n_peers FROM stock_peers GROUP BY ALL) USING (symbol)

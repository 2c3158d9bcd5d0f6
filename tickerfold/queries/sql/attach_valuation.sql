SELECT symbol, date, coalesce(ev_tier, 'none') AS ev_tier, ev_date, enterprisevalue, numberofshares, addtotaldebt,
    marketcapitalization, coalesce(dcf_tier, 'none') AS dcf_tier, dcf_date, dilutedsharesoutstanding
FROM {{kept income_statements}} LEFT JOIN {{valuations}} USING (symbol, date)

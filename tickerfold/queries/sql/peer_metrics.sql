SELECT p.symbol, peer_symbol, company_name, r.date, grossprofitmargin, ebitmargin, ebitdamargin, operatingprofitmargin,
    pretaxprofitmargin, continuousoperationsprofitmargin, netprofitmargin, revenue
FROM {{edges}} p
JOIN {{latest financial_ratios}} r ON r.symbol = peer_symbol
LEFT JOIN {{latest income_statements}} i ON i.symbol = peer_symbol

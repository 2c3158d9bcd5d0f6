WITH reports AS (
    SELECT symbol, date, i.netincome, cashfromoperations AS cash, weightedaverageshsout AS shares,
        if(totalassets > 0, i.netincome / totalassets, NULL) AS roa,
        if(totalcurrentliabilities > 0, totalcurrentassets / totalcurrentliabilities, NULL) AS liquidity,
        if(revenue > 0, grossprofit / revenue, NULL) AS margin,
        if(totalassets > 0, revenue / totalassets, NULL) AS turnover,
        if(totalassets > 0, longtermdebt / totalassets, NULL) AS leverage
    FROM {{quarterly_income}} i
    JOIN {{quarterly balance_sheets}} b USING (symbol, date)
    JOIN {{quarterly cash_flow_statements}} c USING (symbol, date)
), tested AS (
    SELECT r.symbol, r.date, p.date AS prior_date, r.netincome > 0 AS profitable, r.cash > 0 AS cash_positive,
        r.cash > r.netincome AS cash_backed, r.roa > p.roa AS roa_up, r.liquidity > p.liquidity AS liquidity_up,
        r.margin > p.margin AS margin_up, r.turnover > p.turnover AS turnover_up,
        r.leverage < p.leverage AS leverage_down, r.shares <= p.shares AS no_dilution,
        [profitable, cash_positive, cash_backed, roa_up, liquidity_up, margin_up, turnover_up, leverage_down,
            no_dilution] AS outcomes
    FROM reports r LEFT JOIN reports p ON p.symbol = r.symbol AND r.date - p.date BETWEEN 350 AND 380
    QUALIFY row_number() OVER (PARTITION BY r.symbol, r.date ORDER BY p.date DESC) = 1
)
SELECT * EXCLUDE outcomes, len(list_filter(outcomes, lambda passed: passed))::INTEGER AS score,
    list_count(outcomes)::INTEGER AS n_tested
FROM tested

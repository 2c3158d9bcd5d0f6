WITH yields AS (
    SELECT date_trunc('quarter', date)::DATE AS quarter_start, symbol, date,
        freecashflow / marketcapitalization AS fcf_yield
    FROM {{dated cash_flow_statements}} JOIN {{valuations}} USING (symbol, date)
    WHERE period IN ('Q1', 'Q2', 'Q3', 'Q4') AND freecashflow IS NOT NULL AND marketcapitalization > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, quarter_start ORDER BY date DESC) = 1
)
SELECT quarter_start,
    row_number() OVER (PARTITION BY quarter_start ORDER BY fcf_yield DESC, symbol)::INTEGER AS position,
    symbol, date, fcf_yield
FROM yields
QUALIFY position <= 10

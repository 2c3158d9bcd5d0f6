SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date DESC NULLS LAST)::INTEGER AS position,
    period, revenueavg, epsavg, numanalystsrevenue
FROM {{kept analyst_estimates}}

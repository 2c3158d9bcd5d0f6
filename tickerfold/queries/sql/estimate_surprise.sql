WITH actuals AS (
    SELECT * FROM {{finite income_statements}} WHERE period = 'FY'
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1
)
SELECT symbol, date, made.day AS estimatedate, revenue, revenueavg, eps, epsavg,
    (revenue - revenueavg) / nullif(abs(revenueavg), 0) AS revenue_surprise,
    (eps - epsavg) / nullif(abs(epsavg), 0) AS eps_surprise,
    CASE WHEN revenue + revenuelow + revenuehigh IS NULL THEN NULL WHEN revenue > revenuehigh THEN 'above'
        WHEN revenue < revenuelow THEN 'below' ELSE 'within' END AS outcome
FROM actuals a
JOIN {{finite analyst_estimates}} e USING (symbol, date)
JOIN {{days}} filed ON filed.text = a.fillingdate
JOIN {{days}} made ON made.text = e.estimatedate
WHERE made.day < filed.day
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY made.day DESC, e.ingest_seq) = 1

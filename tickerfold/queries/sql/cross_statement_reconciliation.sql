SELECT symbol, date, i.ingest_seq IS NOT NULL AS has_income, b.ingest_seq IS NOT NULL AS has_balance,
    c.ingest_seq IS NOT NULL AS has_cash_flow, list_unique([i.period, b.period, c.period]) > 1 AS period_conflict,
    list_unique([i.reportedcurrency, b.reportedcurrency, c.reportedcurrency]) > 1 AS currency_conflict,
    coalesce(i.netincome <> c.netincome, false) AS netincome_conflict
FROM {{dated income_statements}} i
FULL JOIN {{dated balance_sheets}} b USING (symbol, date)
FULL JOIN {{dated cash_flow_statements}} c USING (symbol, date)
WHERE NOT (has_income AND has_balance AND has_cash_flow) OR period_conflict OR currency_conflict OR netincome_conflict

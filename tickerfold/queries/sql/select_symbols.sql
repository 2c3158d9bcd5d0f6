SELECT symbol, date, period, revenue, netincome FROM {{kept income_statements}}
WHERE symbol IN ('ZQVORA', 'ZQTANU', 'zqmeld')

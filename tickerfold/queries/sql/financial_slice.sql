SELECT symbol, date, period, metric, value FROM {{fact_entries}}
WHERE metric_type = 'income' AND coalesce(fiscalyear, year(date)) = 2020 AND period = 'Q2'

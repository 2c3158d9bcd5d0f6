SELECT 'income_statements' AS table_name, symbol, date, ingest_seq, period, revenue AS amount
FROM {{kept income_statements}}
UNION ALL SELECT 'balance_sheets', symbol, date, ingest_seq, period, totalassets FROM {{kept balance_sheets}}
UNION ALL SELECT 'cash_flow_statements', symbol, date, ingest_seq, period, freecashflow
FROM {{kept cash_flow_statements}}

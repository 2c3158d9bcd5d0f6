-- One wide row per financial fact.
SELECT 'income' AS metric_type, * FROM {{kept income_statements}}
UNION ALL BY NAME SELECT 'balance' AS metric_type, * FROM {{kept balance_sheets}}
UNION ALL BY NAME SELECT 'cash_flow' AS metric_type, * FROM {{kept cash_flow_statements}}
UNION ALL BY NAME SELECT 'ratio' AS metric_type, * FROM {{kept financial_ratios}}
UNION ALL BY NAME SELECT 'analyst' AS metric_type, * FROM {{kept analyst_estimates}}
UNION ALL BY NAME SELECT 'enterprise_value' AS metric_type, * FROM {{kept enterprise_values}}
UNION ALL BY NAME SELECT 'dcf' AS metric_type, * FROM {{kept_models}}

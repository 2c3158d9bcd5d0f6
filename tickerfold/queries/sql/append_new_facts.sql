WITH first_run AS (
    WITH income_statements AS (FROM main.income_statements WHERE fetched_at < '2024-01-01 00:00:00Z'),
        balance_sheets AS (FROM main.balance_sheets WHERE fetched_at < '2024-01-01 00:00:00Z'),
        cash_flow_statements AS (FROM main.cash_flow_statements WHERE fetched_at < '2024-01-01 00:00:00Z'),
        financial_ratios AS (FROM main.financial_ratios WHERE fetched_at < '2024-01-01 00:00:00Z'),
        analyst_estimates AS (FROM main.analyst_estimates WHERE fetched_at < '2024-01-01 00:00:00Z'),
        enterprise_values AS (FROM main.enterprise_values WHERE fetched_at < '2024-01-01 00:00:00Z'),
        discounted_cash_flow AS (FROM main.discounted_cash_flow WHERE fetched_at < '2024-01-01 00:00:00Z')
    SELECT 1 AS run_no, * FROM {{fact_bags}}
)
SELECT symbol, date, metric_type, run_no, ingest_seq, n_metrics, bag['numberofshares'] AS numberofshares,
    bag['dilutedsharesoutstanding'] AS dilutedsharesoutstanding, bag['totaldebt_ev_ratio'] AS totaldebt_ev_ratio
FROM (FROM first_run UNION ALL SELECT 2, * FROM {{fact_bags}})
QUALIFY row_number() OVER (PARTITION BY symbol, date, metric_type ORDER BY run_no) = 1

WITH income_statements AS {{loaded_twice income_statements}},
    enterprise_values AS {{loaded_twice enterprise_values}}
SELECT symbol, date, metric_type, run_no, ingest_seq, numberofshares, totaldebt_ev_ratio
FROM {{append_new_facts}}
WHERE metric_type IN ('income', 'enterprise_value')

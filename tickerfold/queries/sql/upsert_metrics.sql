WITH landed AS (
    SELECT *, fetched_at >= '2024-01-01 00:00:00Z' AS corrects FROM (
        SELECT 'income' AS metric_type, * FROM {{finite income_statements}}
        UNION ALL BY NAME SELECT 'ratio' AS metric_type, * FROM {{finite financial_ratios}}
    ) WHERE symbol IS NOT NULL
), facts AS (
    SELECT * EXCLUDE (corrects, fetched_at, data_source, reportedcurrency, fiscalyear, cik, link,
        fillingdate, accepteddate),
        CASE WHEN NOT corrects THEN 'kept' WHEN bool_and(corrects) OVER fact THEN 'inserted'
            ELSE 'replaced' END AS action
    FROM landed
    WINDOW fact AS (PARTITION BY symbol, date, metric_type)
    QUALIFY row_number() OVER (fact ORDER BY corrects DESC, if(corrects, -ingest_seq, ingest_seq)) = 1
), entries AS (
    SELECT metric_type, ingest_seq, metric, value FROM (
        UNPIVOT facts ON COLUMNS(* EXCLUDE (symbol, date, metric_type, period, ingest_seq, action))
        INTO NAME metric VALUE value
    )
)
SELECT symbol, date, metric_type, metric, value, period, ingest_seq, action
FROM facts LEFT JOIN entries USING (metric_type, ingest_seq)

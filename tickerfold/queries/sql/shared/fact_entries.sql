-- One row per financial fact and bag entry; an empty bag gives a row without metric.
WITH facts AS (FROM {{fact_rows}}), entries AS (
    UNPIVOT (
        SELECT * EXCLUDE (
            ingest_seq, fetched_at, data_source, period, reportedcurrency, fiscalyear, cik, link, year,
            fillingdate, accepteddate, estimatedate
        ) FROM facts
    ) ON COLUMNS(* EXCLUDE (symbol, date, metric_type)) INTO NAME metric VALUE value
    UNION ALL BY NAME FROM {{derived_metrics}}
)
SELECT f.symbol, f.date, f.metric_type, period, fiscalyear,
    try_cast(regexp_extract(period, '^Q([0-9])', 1) AS INTEGER) AS fiscalquarter,
    reportedcurrency, data_source, metric, value, ingest_seq
FROM facts f
LEFT JOIN entries e ON e.symbol = f.symbol AND e.date IS NOT DISTINCT FROM f.date AND e.metric_type = f.metric_type

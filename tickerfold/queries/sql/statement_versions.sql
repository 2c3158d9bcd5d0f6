WITH marked AS (
    SELECT *, lag([totalassets, totaldebt, totalstockholdersequity])
        OVER (PARTITION BY symbol, date, period ORDER BY fetched_at, ingest_seq)
        IS DISTINCT FROM [totalassets, totaldebt, totalstockholdersequity] AS opens
    FROM {{finite balance_sheets}} WHERE symbol IS NOT NULL AND date IS NOT NULL
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY symbol, date, period ORDER BY fetched_at, ingest_seq))::INTEGER
        AS version_no
    FROM marked
)
SELECT symbol, date, period, version_no, totalassets, totaldebt, totalstockholdersequity, min(fetched_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY symbol, date, period ORDER BY version_no) AS valid_to, count(*) AS n_rows
FROM numbered
GROUP BY symbol, date, period, version_no, totalassets, totaldebt, totalstockholdersequity

WITH versions AS (
    SELECT e.* REPLACE (day AS estimatedate)
    FROM {{finite analyst_estimates}} e JOIN {{days}} ON text = e.estimatedate
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date, day ORDER BY ingest_seq) = 1
)
SELECT symbol, date, estimatedate, (row_number() OVER w)::INTEGER AS revision_no, revenueavg,
    (revenueavg - lag(revenueavg) OVER w) / nullif(abs(lag(revenueavg) OVER w), 0) AS change,
    CASE WHEN row_number() OVER w > 1
        THEN (revenueavg - first_value(revenueavg) OVER w) / nullif(abs(first_value(revenueavg) OVER w), 0)
            END AS drift,
    (revenuehigh - revenuelow) / nullif(abs(revenueavg), 0) AS spread
FROM versions
WINDOW w AS (PARTITION BY symbol, date ORDER BY estimatedate)

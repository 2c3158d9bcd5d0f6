-- Cash-flow models, the undated ones dated by their year.
SELECT * FROM (
    SELECT * REPLACE (coalesce(
        date, CASE WHEN regexp_full_match(year, '\d{4}') AND year <> '0000' THEN (year || '-12-31')::DATE END
    ) AS date)
    FROM {{finite discounted_cash_flow}}
)
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_seq) = 1

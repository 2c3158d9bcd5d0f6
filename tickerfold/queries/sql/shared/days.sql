-- The day that each date text in the landed tables stands for.
SELECT text, CASE
    WHEN regexp_matches(text, '^0000|/0000$') THEN NULL
    WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d') THEN try_strptime(text[:10], '%Y-%m-%d')
    WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
END::DATE AS day
FROM (
    SELECT unnest([fillingdate, accepteddate]) AS text FROM income_statements
    UNION SELECT unnest([fillingdate, accepteddate]) FROM balance_sheets
    UNION SELECT unnest([fillingdate, accepteddate]) FROM cash_flow_statements
    UNION SELECT estimatedate FROM analyst_estimates
)

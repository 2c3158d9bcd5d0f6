WITH worded AS (
    SELECT symbol, date, metric_type, regexp_extract_all(concat_ws(' ', title, content), '[\p{L}\p{Nd}]+') AS words
    FROM {{documents}}
), postings AS (
    SELECT symbol, date, metric_type, length, lower(word) AS term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT * EXCLUDE (words), len(words) AS length, unnest(words) AS word FROM worded)
    GROUP BY symbol, date, metric_type, length, term
), searches AS (
    SELECT search, string_split(lower(search), ' ') AS terms
    FROM unnest(['patent dispute', 'Share Buyback', 'freight costs', 'treasurer']) AS asked(search)
)
SELECT search, symbol, date, metric_type, sum(f)::BIGINT AS n_hits,
    sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
FROM searches
JOIN postings ON list_contains(terms, term),
    (SELECT count(*) AS n_all, avg(len(words)) AS mean_length FROM worded)
GROUP BY search, terms, symbol, date, metric_type
HAVING count(*) = len(terms)

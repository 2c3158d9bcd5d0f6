"""Reference implementations of three corpus queries in DuckDB SQL over the ``documents`` table."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, text IS NULL AS has_no_text, line, line_no,
           regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
), judged AS (
    SELECT *, len(words) > 0
              AND count(DISTINCT [source]) OVER (PARTITION BY words) >= if(len(words) <= 2, 10, 4) AS goes
    FROM lines
)
SELECT doc_id,
       CASE WHEN NOT has_no_text THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') END
           AS text,
       count(*) FILTER (goes) AS n_lines_removed,
       coalesce(sum(len(words)) FILTER (goes), 0)::BIGINT AS n_words_removed
FROM judged GROUP BY doc_id, has_no_text
"""

RULE_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS n_host_docs
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS n_run_words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered
          FROM (SELECT * FROM windows WHERE n_run_words = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, n_host_docs, line,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS folded
    FROM (SELECT doc_id, source, n_host_docs, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(folded) > 0
), losses AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_again, count(*) FILTER (goes) AS n_gone,
           sum(len(folded)) FILTER (goes) AS n_lost
    FROM (SELECT *, n_docs > 10 OR n_docs >= 3 AND 100 * n_docs > 50 * n_host_docs AS goes
          FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, folded) AS n_docs FROM lines))
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_again, 0) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           coalesce(n_gone, 0) AS n_lines_removed, coalesce(n_lost, 0)::BIGINT AS n_words_removed,
           n_words_removed > 0 AND n_words - n_words_removed < 20 OR 100 * n_words_removed > 70 * n_words AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, n_lines_removed, n_words_removed, depleted
FROM counts
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
WINDOW same AS (PARTITION BY spaced)
"""

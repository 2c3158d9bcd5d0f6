WITH words AS (
    SELECT symbol, date, ingest_seq, unnest(regexp_extract_all(content, '[A-Za-z0-9]+')) AS peer_symbol
    FROM {{documents}}
)
SELECT symbol, peer_symbol, count(ingest_seq) AS n_mentions, count(DISTINCT ingest_seq) AS n_documents,
    max(date) AS last_date
FROM stock_peers LEFT JOIN words USING (symbol, peer_symbol)
GROUP BY id, symbol, peer_symbol

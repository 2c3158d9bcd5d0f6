WITH links AS (FROM {{links}}), counted AS (
    SELECT a.symbol, b.peer_symbol AS candidate, count(*) AS n_paths
    FROM links a JOIN links b ON b.symbol = a.peer_symbol
    ANTI JOIN links listed ON listed.symbol = a.symbol AND listed.peer_symbol = b.peer_symbol
    WHERE b.peer_symbol <> a.symbol
    GROUP BY ALL
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY n_paths DESC, candidate)::INTEGER AS position,
    candidate, n_paths
FROM counted
QUALIFY position <= 5

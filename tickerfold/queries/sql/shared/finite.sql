-- A landed table with NaN and infinite measures as null. Every column not named here is a measure.
SELECT
    COLUMNS(lambda c: c SIMILAR TO
        'ingest_seq|fetched_at|data_source|symbol|period|.*currency|cik|link|.*date|.*year|(num)?analyst.*|news_.*'),
    list_filter([COLUMNS(lambda c: c NOT SIMILAR TO
        'ingest_seq|fetched_at|data_source|symbol|period|.*currency|cik|link|.*date|.*year|(num)?analyst.*|news_.*'
    )], lambda v: isfinite(v))[1] AS "\0"
FROM source_table

SELECT t.ingest_seq, t.symbol, published_date, s.date AS statement_date, s.day AS fillingdate, revenue, eps
FROM {{targets}} t
LEFT JOIN (FROM {{quarterly_income}} JOIN {{days}} ON text = fillingdate) s ON s.symbol = t.symbol AND s.day < t.day
QUALIFY row_number() OVER (PARTITION BY t.ingest_seq ORDER BY s.date DESC) = 1

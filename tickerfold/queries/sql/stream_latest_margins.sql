SELECT symbol, date, period, ingest_seq, grossprofitmargin, ebitdamargin, netprofitmargin, n_seen
FROM {{latest financial_ratios}}
JOIN (SELECT symbol, count(*) AS n_seen FROM financial_ratios GROUP BY ALL) USING (symbol)

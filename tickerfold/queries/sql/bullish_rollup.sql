SELECT ['firm_year', 'firm', 'year', 'total'][grouping(firm, year) + 1] AS level, firm, year, count(*) AS n_targets,
    sum(bullish)::BIGINT AS n_bullish, count(DISTINCT symbol) AS n_symbols, avg(bullish) AS bullish_share
FROM (SELECT *, coalesce(analyst_company, '') AS firm, year(day)::INTEGER AS year FROM {{targets}})
GROUP BY CUBE (firm, year)
HAVING count(*) > 0

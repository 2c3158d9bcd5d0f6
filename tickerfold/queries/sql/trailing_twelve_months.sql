SELECT symbol, date, if(count(revenue) OVER span = 4, sum(revenue) OVER span, NULL) AS ttm_revenue,
    if(count(ebitda) OVER span = 4, sum(ebitda) OVER span, NULL) AS ttm_ebitda,
    if(count(netincome) OVER span = 4, sum(netincome) OVER span, NULL) AS ttm_netincome,
    ttm_netincome / nullif(ttm_revenue, 0) AS ttm_net_margin
FROM {{quarterly_income}}
WINDOW span AS (PARTITION BY symbol ORDER BY date ROWS 3 PRECEDING)
QUALIFY count(*) OVER span = 4 AND date - min(date) OVER span BETWEEN 255 AND 295

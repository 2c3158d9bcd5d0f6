WITH quotes AS (
    SELECT symbol, date, stockprice, marketcapitalization, date_trunc('quarter', date)::DATE AS quarter_start
    FROM {{dated enterprise_values}}
    WHERE stockprice > 0 AND marketcapitalization > 0
    QUALIFY date = max(date) OVER (PARTITION BY symbol, quarter_start)
), years AS (
    SELECT symbol, date, list_reduce(list(netincome) OVER span, lambda a, b: a + b) AS earnings,
        max(filed.day) OVER span AS last_filed
    FROM {{quarterly_income}} s LEFT JOIN {{days}} filed ON filed.text = s.fillingdate
    WINDOW span AS (PARTITION BY symbol ORDER BY date ROWS 3 PRECEDING)
    QUALIFY count(netincome) OVER span = 4 AND count(filed.day) OVER span = 4
        AND date - min(date) OVER span BETWEEN 255 AND 295
), yields AS (
    SELECT q.symbol, quarter_start, stockprice, arg_max(earnings, y.date) / marketcapitalization AS earnings_yield
    FROM quotes q JOIN years y ON y.symbol = q.symbol AND q.date - y.date BETWEEN 0 AND 365 AND last_filed < q.date
    GROUP BY q.symbol, quarter_start, stockprice, marketcapitalization
), members AS (
    SELECT y.quarter_start, later.stockprice / y.stockprice - 1 AS gain,
        5 * (row_number() OVER (PARTITION BY y.quarter_start ORDER BY earnings_yield, y.symbol) - 1)
            // count(*) OVER (PARTITION BY y.quarter_start) + 1 AS fifth
    FROM yields y
    LEFT JOIN quotes later ON later.symbol = y.symbol AND later.quarter_start = y.quarter_start + INTERVAL 3 MONTH
)
SELECT quarter_start, fifth::INTEGER AS portfolio, count(*) AS n_members, count(gain) AS n_scored,
    avg(gain) AS mean_return, median(gain) AS median_return
FROM members GROUP BY ALL

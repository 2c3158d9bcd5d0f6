WITH reports AS (
    SELECT date_trunc('quarter', date)::DATE AS quarter_start, symbol, netprofitmargin, roe, currentratio
    FROM {{finite financial_ratios}}
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND period IN ('Q1', 'Q2', 'Q3', 'Q4')
    QUALIFY row_number() OVER (PARTITION BY symbol, quarter_start ORDER BY date DESC, ingest_seq) = 1
)
SELECT quarter_start, metric, symbol, value, count(*) OVER market AS n_companies,
    rank() OVER (market ORDER BY value DESC) AS market_rank, percent_rank() OVER (market ORDER BY value) AS percentile
FROM (UNPIVOT reports ON netprofitmargin, roe, currentratio INTO NAME metric VALUE value)
WINDOW market AS (PARTITION BY quarter_start, metric)

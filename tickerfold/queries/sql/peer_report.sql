WITH rounded AS (
    SELECT *, list_transform(
        [revenue / 1000000, grossprofitmargin * 100, ebitmargin * 100, ebitdamargin * 100, netprofitmargin * 100],
        lambda v: if(v < 0, '-', '') || round(abs(nullif(v, 0))::VARCHAR::DECIMAL(38, 20), 1)
    ) AS texts
    FROM {{peer_metrics}}
)
SELECT symbol, peer_symbol, coalesce(company_name[:29], 'N/A') AS company,
    coalesce('$' || texts[1] || 'M', 'N/A') AS revenue_text, coalesce(texts[2] || '%', 'N/A') AS gross_pct,
    coalesce(texts[3] || '%', 'N/A') AS ebit_pct, coalesce(texts[4] || '%', 'N/A') AS ebitda_pct,
    coalesce(texts[5] || '%', 'N/A') AS net_pct
FROM rounded

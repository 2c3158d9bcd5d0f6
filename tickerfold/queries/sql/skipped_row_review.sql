WITH landed AS (
    SELECT *, [
        revenue, costofrevenue, grossprofit, researchanddevelopmentexpenses, generalandadministrativeexpenses,
        sellingandmarketingexpenses, operatingexpenses, operatingincome, interestexpense, ebitda, netincome, eps,
        epsdiluted, weightedaverageshsout, weightedaverageshsoutdil
    ] AS measures, min(ingest_seq) OVER (PARTITION BY symbol, date) AS kept_seq
    FROM {{finite income_statements}} WHERE symbol IS NOT NULL
), compared AS (
    SELECT s.*, k.period AS kept_period, k.revenue AS kept_revenue,
        len(list_filter(list_zip(s.measures, k.measures), lambda p: p[1] IS DISTINCT FROM p[2]))::INTEGER AS n_changed
    FROM landed s JOIN landed k ON k.ingest_seq = s.kept_seq AND k.ingest_seq <> s.ingest_seq
)
SELECT ingest_seq, symbol, date, kept_seq,
    CASE WHEN period IS DISTINCT FROM kept_period THEN 'period_collision' WHEN n_changed > 0 THEN 'restatement'
        ELSE 'duplicate' END AS reason,
    n_changed, kept_revenue, revenue AS skipped_revenue
FROM compared

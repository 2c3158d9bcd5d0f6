WITH series AS (
    SELECT symbol, date, metric, value, median(value) OVER (PARTITION BY symbol, metric) AS median
    FROM (UNPIVOT {{quarterly_income}} ON revenue, operatingexpenses, weightedaverageshsout
        INTO NAME metric VALUE value)
)
SELECT *, median(abs(value - median)) OVER (PARTITION BY symbol, metric) AS mad
FROM series
QUALIFY count(*) OVER (PARTITION BY symbol, metric) >= 8 AND mad > 0 AND abs(value - median) > 10 * mad

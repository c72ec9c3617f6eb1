-- Volatility, worst fall from a peak and beta of each symbol, in DuckDB.
WITH staged AS (
    SELECT * FROM price_history WHERE close > 0 AND high >= low AND date IS NOT NULL AND symbol IS NOT NULL
),
moves AS (
    SELECT date, symbol, CAST(close AS DOUBLE) / LAG(close) OVER w - 1 AS r,
           1 - CAST(close AS DOUBLE) / MAX(close) OVER w AS fall
    FROM staged WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
paired AS (
    SELECT a.*, CASE WHEN a.r IS NOT NULL THEN b.r END AS m
    FROM moves a LEFT JOIN moves b ON a.date = b.date AND b.symbol = 'MKTIDX50'
)
SELECT symbol, COUNT(*) AS bars, stddev_samp(r) * sqrt(252) AS volatility, MAX(fall) AS max_drawdown,
       CASE WHEN COUNT(m) > 1 AND MAX(m) > MIN(m) THEN covar_samp(r, m) / var_samp(m) END AS beta
FROM paired GROUP BY symbol

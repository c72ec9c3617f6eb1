-- Value of holding every stock whose bar before was bullish, and of the benchmark, in DuckDB.
WITH ind AS (
__INDICATORS__
),
change AS (
    SELECT date, symbol,
           CAST(close AS DOUBLE) / LAG(CAST(close AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r,
           LAG(trend_signal) OVER (PARTITION BY symbol ORDER BY date) = 'Bullish' AND symbol <> 'MKTIDX50' AS held
    FROM ind
),
days AS (
    SELECT date, COUNT(*) FILTER (WHERE held) AS holdings,
           COALESCE(AVG(r) FILTER (WHERE held), 0) AS mean, COALESCE(MAX(r) FILTER (WHERE symbol = 'MKTIDX50'), 0) AS market
    FROM change GROUP BY date
)
SELECT date, holdings,
       100 * PRODUCT(1 + mean) OVER (ORDER BY date) AS portfolio_value,
       100 * PRODUCT(1 + market) OVER (ORDER BY date) AS benchmark_value
FROM days

-- Bars trading at least three times the mean volume of the 20 bars before them, in DuckDB.
WITH staged AS (
    SELECT date, symbol, volume FROM price_history
    WHERE close > 0 AND high >= low AND date IS NOT NULL AND symbol IS NOT NULL
),
framed AS (
    SELECT *, SUM(CAST(volume AS HUGEINT)) OVER w AS ps, COUNT(volume) OVER w AS pn FROM staged
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT date, symbol, volume,
       CAST((2 * ps + pn) // (2 * pn) AS DECIMAL(20,0)) AS prior_vol_ma_20,
       CAST(CAST((2 * 100 * volume * pn + ps) // (2 * ps) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS volume_ratio
FROM framed
WHERE volume IS NOT NULL AND pn > 0 AND ps > 0 AND volume * pn >= 3 * ps

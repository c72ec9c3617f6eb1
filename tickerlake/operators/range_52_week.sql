-- 252-bar high and low close per staged bar and the distance from both, in DuckDB.
WITH staged AS (
    SELECT date, symbol, close, CAST(close * 10000 AS HUGEINT) AS c FROM price_history
    WHERE close > 0 AND high >= low AND date IS NOT NULL AND symbol IS NOT NULL
),
framed AS (
    SELECT *, MAX(c) OVER w AS hi, MIN(c) OVER w AS lo FROM staged
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)
SELECT date, symbol, close,
       CAST(CAST(hi AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(12,4)) AS high_52w,
       CAST(CAST(lo AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(12,4)) AS low_52w,
       CAST(CAST(sign(hi - c) * ((2 * abs(10000 * (hi - c)) + hi) // (2 * hi)) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS pct_below_high,
       CAST(CAST(sign(c - lo) * ((2 * abs(10000 * (c - lo)) + lo) // (2 * lo)) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS pct_above_low
FROM framed

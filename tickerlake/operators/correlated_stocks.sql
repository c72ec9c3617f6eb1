-- Each stock's ten most correlated others, in DuckDB: all pairs joined by date.
WITH r AS (
    SELECT date, symbol, CAST(close AS DOUBLE) / LAG(CAST(close AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r
    FROM price_history WHERE close > 0 AND high >= low
),
pairs AS (
    SELECT a.symbol, b.symbol AS other_symbol, corr(a.r, b.r) AS correlation, COUNT(*) AS days
    FROM r a JOIN r b ON a.date = b.date AND a.symbol <> b.symbol
    WHERE a.r IS NOT NULL AND b.r IS NOT NULL
    GROUP BY ALL
    HAVING COUNT(*) >= 252 AND MIN(a.r) < MAX(a.r) AND MIN(b.r) < MAX(b.r)
)
SELECT symbol, CAST(ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY correlation DESC, other_symbol) AS INTEGER) AS position,
       other_symbol, correlation, days
FROM pairs
QUALIFY position <= 10

-- Market days a symbol misses between its first and last staged bar, in DuckDB
-- (a plain range join; fine at test sizes).
WITH staged AS (
    SELECT date, symbol FROM price_history
    WHERE close > 0 AND high >= low AND date IS NOT NULL AND symbol IS NOT NULL
),
days AS (SELECT DISTINCT date FROM staged),
span AS (SELECT symbol, MIN(date) AS first_date, MAX(date) AS last_date FROM staged GROUP BY symbol)
SELECT s.symbol, d.date
FROM span s JOIN days d ON d.date > s.first_date AND d.date < s.last_date
WHERE NOT EXISTS (SELECT 1 FROM staged x WHERE x.symbol = s.symbol AND x.date = d.date)

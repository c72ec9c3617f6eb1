-- Weekly and monthly bars of each symbol, in DuckDB.
WITH staged AS (
    SELECT * FROM price_history WHERE close > 0 AND high >= low AND date IS NOT NULL AND symbol IS NOT NULL
),
dated AS (
    SELECT 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS start, * FROM staged
    UNION ALL
    SELECT 'month', CAST(date_trunc('month', date) AS DATE), * FROM staged
)
SELECT period, start, symbol, first(open ORDER BY date) AS open, MAX(high) AS high, MIN(low) AS low,
       last(close ORDER BY date) AS close, CAST(SUM(volume) AS BIGINT) AS volume, COUNT(*) AS bars
FROM dated GROUP BY period, start, symbol

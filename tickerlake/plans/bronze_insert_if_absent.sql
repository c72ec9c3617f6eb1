-- Stored bars after inserting the first delivery of every unstored bar of
-- listed tickers, all batch kinds, in DuckDB.
WITH norm AS (
__NORMALIZED__
),
first AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY date, symbol ORDER BY received_at, batch_id) AS rn FROM norm
    ) WHERE rn = 1
)
SELECT date, symbol, open, high, low, close, volume FROM price_history
UNION ALL
SELECT date, symbol, CAST(open AS DECIMAL(12,4)), CAST(high AS DECIMAL(12,4)), CAST(low AS DECIMAL(12,4)),
       CAST(close AS DECIMAL(12,4)), volume FROM first f
WHERE NOT EXISTS (SELECT 1 FROM price_history p WHERE p.date = f.date AND p.symbol = f.symbol)

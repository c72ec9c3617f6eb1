-- Stored bars after the daily load, in DuckDB: stored rows, plus the first
-- delivery (earliest received, then smallest batch) of each bar not stored,
-- from daily and retry batches of daily-universe tickers inside their windows.
WITH runs AS (SELECT batch_id, as_of, days_back FROM fetch_batches WHERE kind IN ('daily', 'retry')),
norm AS (
    SELECT n.* FROM (
__NORMALIZED_DAILY__
    ) n JOIN runs r ON n.batch_id = r.batch_id
    WHERE n.date >= r.as_of - r.days_back AND n.date < r.as_of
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

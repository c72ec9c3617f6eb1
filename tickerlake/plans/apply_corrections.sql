-- Stored bars after the corrections load, in DuckDB: each bar's newest clean
-- delivery (latest received, then greatest batch) replaces a stored bar that is
-- older than it, and is added where no bar is stored.
WITH newest AS (
    SELECT date, symbol, received_at, CAST(open AS DECIMAL(12,4)) AS open, CAST(high AS DECIMAL(12,4)) AS high,
           CAST(low AS DECIMAL(12,4)) AS low, CAST(close AS DECIMAL(12,4)) AS close, volume
    FROM (
__NORMALIZED__
    )
    WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low AND volume IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY date, symbol ORDER BY received_at DESC, batch_id DESC) = 1
)
SELECT p.date, p.symbol, p.open, p.high, p.low, p.close, p.volume
FROM price_history p LEFT JOIN newest n ON p.date = n.date AND p.symbol = n.symbol AND n.received_at > p.loaded_at
WHERE n.date IS NULL
UNION ALL
SELECT n.date, n.symbol, n.open, n.high, n.low, n.close, n.volume
FROM newest n LEFT JOIN price_history p ON p.date = n.date AND p.symbol = n.symbol
WHERE p.date IS NULL OR n.received_at > p.loaded_at

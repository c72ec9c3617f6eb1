-- The newest version of every bar known at each daily report (10:30 UTC), in
-- DuckDB: what a correction load would give from earlier rows alone. Each
-- report's symbols are series of their own, named 'as_of|symbol'.
SELECT v.date, strftime(r.as_of, '%Y-%m-%d') || '|' || v.symbol AS symbol, v.open, v.high, v.low, v.close, v.volume
FROM (SELECT DISTINCT as_of FROM fetch_batches WHERE kind = 'daily') r
JOIN (
    SELECT date, symbol, open, high, low, close, volume, loaded_at AS since, 1 AS stored, 0 AS batch_id FROM price_history
    UNION ALL
    SELECT date, symbol, CAST(open AS DECIMAL(12,4)), CAST(high AS DECIMAL(12,4)), CAST(low AS DECIMAL(12,4)),
           CAST(close AS DECIMAL(12,4)), volume, received_at, 0, batch_id
    FROM (
__NORMALIZED__
    ) WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low AND volume IS NOT NULL
) v ON v.since <= r.as_of + INTERVAL '10 hours 30 minutes'
QUALIFY ROW_NUMBER() OVER (PARTITION BY r.as_of, v.symbol, v.date ORDER BY v.since DESC, v.stored DESC, v.batch_id DESC) = 1

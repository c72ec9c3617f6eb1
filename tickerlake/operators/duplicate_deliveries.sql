WITH norm AS (
__NORMALIZED_ALL__
)
SELECT date, symbol, CAST(COUNT(*) AS BIGINT) AS deliveries,
       CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS batches,
       CAST(COUNT(DISTINCT (open, high, low, close, volume)) AS BIGINT) AS versions
FROM norm GROUP BY date, symbol HAVING COUNT(*) > 1

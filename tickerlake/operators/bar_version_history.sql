-- Versions of each delivered bar with their valid times, in DuckDB.
WITH norm AS (
__NORMALIZED__
),
newest AS (
    SELECT DISTINCT * FROM norm QUALIFY batch_id = MAX(batch_id) OVER (PARTITION BY date, symbol, received_at)
),
marked AS (
    SELECT *, (open, high, low, close, volume) IS DISTINCT FROM LAG((open, high, low, close, volume)) OVER w
              OR ROW_NUMBER() OVER w = 1 AS starts
    FROM newest WINDOW w AS (PARTITION BY date, symbol ORDER BY received_at)
)
SELECT date, symbol, CAST(open AS DECIMAL(12,4)) AS open, CAST(high AS DECIMAL(12,4)) AS high, CAST(low AS DECIMAL(12,4)) AS low,
       CAST(close AS DECIMAL(12,4)) AS close, volume, received_at AS valid_from,
       LEAD(received_at) OVER (PARTITION BY date, symbol ORDER BY received_at) AS valid_to
FROM marked WHERE starts

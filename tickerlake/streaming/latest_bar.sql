-- Each listed symbol's latest delivered date and that date's first-delivered close, in DuckDB.
WITH norm AS (
__NORMALIZED__
)
SELECT symbol, date, CAST(close AS DECIMAL(12,4)) AS close FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date DESC, received_at, batch_id) AS rn FROM norm
) WHERE rn = 1

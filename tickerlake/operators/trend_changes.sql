WITH ind AS (
__INDICATORS__
),
prev AS (
    SELECT date, symbol, trend_signal,
           LAG(trend_signal) OVER (PARTITION BY symbol ORDER BY date) AS previous_trend
    FROM ind
)
SELECT date, symbol, previous_trend, trend_signal FROM prev
WHERE previous_trend IS NOT NULL AND previous_trend <> trend_signal

WITH ind AS (
__INDICATORS__
)
SELECT symbol, date, close, rsi_14, rsi_signal, trend_signal, ma_20, ma_50 FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
    FROM ind WHERE date <= (SELECT MAX(date) FROM ind)
) WHERE rn = 1

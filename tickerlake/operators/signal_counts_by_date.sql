WITH ind AS (
__INDICATORS__
)
SELECT date,
       CAST(COUNT(*) FILTER (WHERE rsi_signal = 'Overbought') AS BIGINT) AS overbought,
       CAST(COUNT(*) FILTER (WHERE rsi_signal = 'Oversold') AS BIGINT) AS oversold,
       CAST(COUNT(*) FILTER (WHERE rsi_signal = 'Neutral') AS BIGINT) AS neutral_rsi,
       CAST(COUNT(*) FILTER (WHERE trend_signal = 'Bullish') AS BIGINT) AS bullish,
       CAST(COUNT(*) FILTER (WHERE trend_signal = 'Bearish') AS BIGINT) AS bearish,
       CAST(COUNT(*) FILTER (WHERE trend_signal = 'Neutral') AS BIGINT) AS neutral_trend
FROM ind GROUP BY date

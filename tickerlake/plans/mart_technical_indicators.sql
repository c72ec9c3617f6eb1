-- Indicator mart over price_history, in DuckDB. Means, returns and RSI are
-- computed on integers (prices in 1e-4 units) and rounded half away from zero
-- with r(a, b) = sign(a) * ((2|a| + b) // 2b); the deviation uses DuckDB's own
-- stddev_samp, a double, so it is an independent check everywhere except exact
-- rounding ties, which the indicator tests cover against high-precision decimals.
WITH staged AS (
    SELECT date, symbol, open, high, low, close, volume,
           CAST(close * 10000 AS HUGEINT) AS c
    FROM price_history
    WHERE close > 0 AND high >= low AND date IS NOT NULL AND symbol IS NOT NULL
),
framed AS (
    SELECT *,
           LAG(c) OVER (PARTITION BY symbol ORDER BY date) AS p,
           SUM(c) OVER w20 AS s20, COUNT(*) OVER w20 AS n20,
           SUM(c) OVER w50 AS s50, COUNT(*) OVER w50 AS n50,
           SUM(CAST(volume AS HUGEINT)) OVER w20 AS sv, COUNT(volume) OVER w20 AS nv,
           STDDEV_SAMP(close) OVER w20 AS sd
    FROM staged
    WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
rounded AS (
    SELECT *,
           CASE WHEN p IS NOT NULL AND p <> 0 THEN
               sign((c - p)) * ((2 * abs((c - p) * 1000000) + p) // (2 * p)) END AS r_units,
           sign(s20) * ((2 * abs(s20) + 100 * n20) // (200 * n20)) AS m20,
           sign(s50) * ((2 * abs(s50) + 100 * n50) // (200 * n50)) AS m50,
           CASE WHEN nv > 0 THEN sign(sv) * ((2 * abs(sv) + nv) // (2 * nv)) END AS vm,
           CASE WHEN n20 > 1 THEN ROUND(CAST(sd AS DOUBLE), 4) END AS sd4
    FROM framed
),
rsi AS (
    SELECT *,
           SUM(CASE WHEN r_units > 0 THEN r_units ELSE 0 END) OVER w14 AS g,
           SUM(CASE WHEN r_units < 0 THEN -r_units ELSE 0 END) OVER w14 AS l
    FROM rounded
    WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT date, symbol, open, high, low, close, volume,
       CAST(CAST(r_units AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(18,4)) AS daily_return_pct,
       CAST(CAST(m20 AS DECIMAL(30,0)) * 0.01 AS DECIMAL(12,2)) AS ma_20,
       CAST(CAST(m50 AS DECIMAL(30,0)) * 0.01 AS DECIMAL(12,2)) AS ma_50,
       CAST(vm AS DECIMAL(20,0)) AS vol_ma_20,
       CAST(CAST(CASE WHEN sd4 IS NOT NULL THEN
           sign(m20 * 100 + 2 * CAST(round(sd4 * 10000) AS HUGEINT))
           * ((2 * abs(m20 * 100 + 2 * CAST(round(sd4 * 10000) AS HUGEINT)) + 100) // 200) END AS DECIMAL(30,0)) * 0.01 AS DECIMAL(12,2)) AS bb_upper,
       CAST(CAST(CASE WHEN sd4 IS NOT NULL THEN
           sign(m20 * 100 - 2 * CAST(round(sd4 * 10000) AS HUGEINT))
           * ((2 * abs(m20 * 100 - 2 * CAST(round(sd4 * 10000) AS HUGEINT)) + 100) // 200) END AS DECIMAL(30,0)) * 0.01 AS DECIMAL(12,2)) AS bb_lower,
       CAST(CAST(CASE WHEN l = 0 THEN 10000 WHEN g = 0 THEN 0
                 ELSE (2 * 10000 * g + (g + l)) // (2 * (g + l)) END AS DECIMAL(30,0)) * 0.01 AS DECIMAL(5,2)) AS rsi_14,
       CASE WHEN l = 0 OR 3 * g > 7 * l THEN 'Overbought'
            WHEN g = 0 OR 7 * g < 3 * l THEN 'Oversold'
            ELSE 'Neutral' END AS rsi_signal,
       CASE WHEN c > m20 * 100 AND m20 > m50 THEN 'Bullish'
            WHEN c < m20 * 100 AND m20 < m50 THEN 'Bearish'
            ELSE 'Neutral' END AS trend_signal,
       CAST(CAST(CASE WHEN m50 > 0 THEN
           sign(100 * (c - 100 * m50)) * ((2 * abs(100 * (c - 100 * m50)) + m50) // (2 * m50)) END AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS pct_from_ma50,
       CAST(CASE WHEN sd4 IS NOT NULL THEN sd4 END AS DECIMAL(12,4)) AS stddev_20
FROM rsi

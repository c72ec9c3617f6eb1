-- Sector mart in DuckDB with plain windows: the sector mean over
-- PARTITION BY (sector, date), exact on integers, and RANK() per date.
WITH ind AS (
__INDICATORS__
),
joined AS (
    SELECT i.*, s.sector, CAST(i.daily_return_pct * 10000 AS HUGEINT) AS r
    FROM ind i LEFT JOIN sector_map s ON i.symbol = s.symbol
),
framed AS (
    SELECT *,
           SUM(r) OVER (PARTITION BY sector, date) AS sr,
           COUNT(r) OVER (PARTITION BY sector, date) AS nr,
           RANK() OVER (PARTITION BY date ORDER BY daily_return_pct DESC NULLS LAST) AS rk
    FROM joined
)
SELECT date, symbol, sector, close, daily_return_pct, rsi_14, rsi_signal, trend_signal,
       ma_20, ma_50, bb_upper, bb_lower,
       CAST(CAST(CASE WHEN nr > 0 THEN sign(sr) * ((2 * abs(sr) + nr) // (2 * nr)) END AS DECIMAL(30,0)) * 0.0001
            AS DECIMAL(18,4)) AS sector_avg_return,
       CAST(rk AS BIGINT) AS daily_return_rank
FROM framed

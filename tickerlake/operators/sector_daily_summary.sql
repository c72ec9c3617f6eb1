WITH ind AS (
__INDICATORS__
),
joined AS (
    SELECT i.*, s.sector, CAST(i.daily_return_pct * 10000 AS HUGEINT) AS r
    FROM ind i LEFT JOIN sector_map s ON i.symbol = s.symbol
),
agg AS (
    SELECT date, sector, COUNT(*) AS symbols,
           COUNT(*) FILTER (WHERE r > 0) AS advancers, COUNT(*) FILTER (WHERE r < 0) AS decliners,
           SUM(r) AS sr, COUNT(r) AS nr,
           COUNT(*) FILTER (WHERE rsi_signal = 'Overbought') AS overbought,
           COUNT(*) FILTER (WHERE rsi_signal = 'Oversold') AS oversold
    FROM joined GROUP BY date, sector
)
SELECT date, sector, CAST(symbols AS BIGINT) AS symbols, CAST(advancers AS BIGINT) AS advancers,
       CAST(decliners AS BIGINT) AS decliners,
       CAST(CAST(CASE WHEN nr > 0 THEN sign(sr) * ((2 * abs(sr) + nr) // (2 * nr)) END AS DECIMAL(30,0)) * 0.0001
            AS DECIMAL(18,4)) AS avg_return,
       CAST(overbought AS BIGINT) AS overbought, CAST(oversold AS BIGINT) AS oversold
FROM agg

WITH ind AS (
__INDICATORS__
),
today AS (
    SELECT i.*, s.sector, CAST(i.daily_return_pct * 10000 AS HUGEINT) AS r
    FROM ind i LEFT JOIN sector_map s ON i.symbol = s.symbol
    WHERE i.date = (SELECT MAX(date) FROM ind)
),
agg AS (SELECT sector, COUNT(*) AS symbols, SUM(r) AS sr, COUNT(r) AS nr FROM today GROUP BY sector)
SELECT sector, CAST(symbols AS BIGINT) AS symbols,
       CAST(CAST(CASE WHEN nr > 0 THEN sign(sr) * ((2 * abs(sr) + nr) // (2 * nr)) END AS DECIMAL(30,0)) * 0.0001
            AS DECIMAL(18,4)) AS avg_return
FROM agg

-- Per month and sector: bars, exact mean daily return, rank among sectors, in DuckDB.
WITH ind AS (
__INDICATORS__
),
joined AS (
    SELECT date_trunc('month', i.date) AS month, s.sector, CAST(i.daily_return_pct * 10000 AS HUGEINT) AS r
    FROM ind i LEFT JOIN sector_map s ON i.symbol = s.symbol
),
agg AS (SELECT month, sector, COUNT(*) AS bars, SUM(r) AS sr, COUNT(r) AS nr FROM joined GROUP BY month, sector),
means AS (
    SELECT CAST(month AS DATE) AS month, sector, CAST(bars AS BIGINT) AS bars,
           CAST(CAST(CASE WHEN nr > 0 THEN sign(sr) * ((2 * abs(sr) + nr) // (2 * nr)) END AS DECIMAL(30,0)) * 0.0001
                AS DECIMAL(18,4)) AS avg_return
    FROM agg
)
SELECT *, CAST(RANK() OVER (PARTITION BY month ORDER BY avg_return DESC NULLS LAST) AS BIGINT) AS sector_rank FROM means

-- Intermediate model as Spark SQL over the staging view, so the view is
-- re-analysed (and the stored table re-listed) on every read. Same arithmetic
-- as models.int_daily_returns: prices in 1e-4 units, exact half-away rounding,
-- trailing sums as running sums minus the running sum n rows back.
WITH base AS (
    SELECT date, symbol, open, high, low, close, volume,
           CAST(close * 10000 AS BIGINT) AS c,
           CAST(volume AS DECIMAL(38,0)) AS v
    FROM __STAGING__
),
run AS (
    SELECT *,
           LAG(c) OVER w AS p,
           ROW_NUMBER() OVER w AS rn,
           SUM(c) OVER wr AS cs,
           SUM(CAST(CAST(c AS DECIMAL(38,0)) * CAST(c AS DECIMAL(38,0)) AS DECIMAL(38,0))) OVER wr AS cq,
           SUM(COALESCE(v, CAST(0 AS DECIMAL(38,0)))) OVER wr AS cv,
           SUM(CASE WHEN v IS NULL THEN 0 ELSE 1 END) OVER wr AS cn
    FROM base
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
           wr AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
framed AS (
    SELECT *,
           cs - COALESCE(LAG(cs, 20) OVER w, 0) AS s20,
           cs - COALESCE(LAG(cs, 50) OVER w, 0) AS s50,
           cq - COALESCE(LAG(cq, 20) OVER w, 0) AS q20,
           cv - COALESCE(LAG(cv, 20) OVER w, 0) AS v20,
           cn - COALESCE(LAG(cn, 20) OVER w, 0) AS vn20,
           LEAST(rn, 20) AS n20,
           LEAST(rn, 50) AS n50
    FROM run
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
spread AS (
    SELECT *,
           CAST(4 * (CAST(n20 AS DECIMAL(38,0)) * q20 - CAST(s20 AS DECIMAL(38,0)) * CAST(s20 AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS four_n,
           CAST(CAST(n20 AS DECIMAL(38,0)) * CAST(n20 - 1 AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS m
    FROM framed
),
guess AS (
    SELECT *,
           CAST(CASE WHEN m > 0 THEN FLOOR(SQRT(CAST(four_n AS DOUBLE) / (4.0 * CAST(m AS DOUBLE))) + 0.5) END AS DECIMAL(38,0)) AS k0
    FROM spread
),
checked AS (
    SELECT *,
           CASE WHEN four_n >= CAST((2 * k0 + 1) * (2 * k0 + 1) AS DECIMAL(38,0)) * m THEN k0 + 1
                WHEN k0 > 0 AND four_n < CAST((2 * k0 - 1) * (2 * k0 - 1) AS DECIMAL(38,0)) * m THEN k0 - 1
                ELSE k0 END AS k
    FROM guess
)
SELECT date, symbol, open, high, low, close, volume,
       CAST(CAST(CASE WHEN p <> 0 THEN CAST(SIGN(c - p) AS INT) * ((2 * ABS((c - p) * 1000000) + p) DIV (2 * p)) END
                 AS DECIMAL(18,0)) / 10000 AS DECIMAL(18,4)) AS daily_return_pct,
       CAST(CAST(CAST(SIGN(s20) AS INT) * ((2 * ABS(s20) + 100 * n20) DIV (200 * n20)) AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2)) AS ma_20,
       CAST(CAST(CAST(SIGN(s50) AS INT) * ((2 * ABS(s50) + 100 * n50) DIV (200 * n50)) AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2)) AS ma_50,
       CAST(CASE WHEN vn20 > 0 THEN CAST(SIGN(v20) AS INT) * ((2 * ABS(v20) + vn20) DIV (2 * vn20)) END AS DECIMAL(20,0)) AS vol_ma_20,
       CAST(CASE WHEN n20 >= 2 THEN k / 10000 END AS DECIMAL(12,4)) AS stddev_20
FROM checked

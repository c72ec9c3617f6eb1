WITH ind AS (
__INDICATORS__
),
one AS (SELECT * FROM ind WHERE symbol = 'MKTIDX50')
SELECT date, close, ma_20, ma_50 FROM one
WHERE date <= (SELECT MAX(date) FROM one)
  AND date >= CAST((SELECT MAX(date) FROM one) - INTERVAL 12 MONTH AS DATE)

WITH ind AS (
__INDICATORS__
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY daily_return_pct DESC, symbol) AS INTEGER) AS position,
       symbol, close, daily_return_pct
FROM ind WHERE date = (SELECT MAX(date) FROM ind) AND daily_return_pct IS NOT NULL
ORDER BY daily_return_pct DESC, symbol LIMIT 10

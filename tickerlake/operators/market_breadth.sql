WITH ind AS (
__INDICATORS__
)
SELECT date,
       CAST(COUNT(*) FILTER (WHERE daily_return_pct > 0) AS BIGINT) AS advancers,
       CAST(COUNT(*) FILTER (WHERE daily_return_pct < 0) AS BIGINT) AS decliners,
       CAST(COUNT(*) FILTER (WHERE daily_return_pct = 0) AS BIGINT) AS unchanged,
       CAST(COUNT(*) FILTER (WHERE daily_return_pct IS NULL) AS BIGINT) AS no_return
FROM ind GROUP BY date

-- Four gate checks per fetch batch, in DuckDB.
WITH report AS (
__BATCH_REPORT__
)
SELECT batch_id, 'non_empty' AS "check", CAST(CASE WHEN rows = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations, rows > 0 AS passed FROM report
UNION ALL SELECT batch_id, 'positive_prices', positive_prices, positive_prices = 0 FROM report
UNION ALL SELECT batch_id, 'high_low', high_low, high_low = 0 FROM report
UNION ALL SELECT batch_id, 'critical_nulls', critical_nulls, critical_nulls = 0 FROM report

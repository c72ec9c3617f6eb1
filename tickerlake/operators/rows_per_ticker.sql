SELECT batch_id, ticker, CAST(COUNT(*) AS BIGINT) AS rows FROM bar_feed GROUP BY batch_id, ticker

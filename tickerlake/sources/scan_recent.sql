SELECT batch_id, ticker, Date, Open, High, Low, Close, Volume, received_at
FROM bar_feed WHERE batch_id IN (SELECT batch_id FROM fetch_batches WHERE kind IN ('daily', 'retry'))

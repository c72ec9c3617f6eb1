-- Requested tickers with no feed row in their batch, in DuckDB.
SELECT DISTINCT b.batch_id, t.ticker
FROM fetch_batches b, unnest(b.tickers) AS t(ticker)
WHERE NOT EXISTS (SELECT 1 FROM bar_feed f WHERE f.batch_id = b.batch_id AND f.ticker = t.ticker)

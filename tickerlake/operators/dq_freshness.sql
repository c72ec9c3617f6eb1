-- Stored rows dated each daily run's as_of, in DuckDB.
SELECT b.batch_id, b.as_of,
       CAST((SELECT COUNT(*) FROM price_history p WHERE p.date = b.as_of) AS BIGINT) AS rows_on_as_of,
       (SELECT COUNT(*) FROM price_history p WHERE p.date = b.as_of) = 0 AS warning
FROM fetch_batches b WHERE b.kind = 'daily'

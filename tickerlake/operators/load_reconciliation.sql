-- What a load of all deliveries does with each batch's rows, in DuckDB.
WITH norm AS (
__NORMALIZED_ALL__
),
judged AS (
    SELECT batch_id, received_at, date, symbol,
           CASE WHEN symbol IS NULL OR symbol NOT IN (SELECT replace(ticker, '.NS', '') FROM watchlist WHERE ticker IS NOT NULL) THEN 'outside'
                WHEN length(symbol) > 20 OR greatest(abs(open), abs(high), abs(low), abs(close)) >= 100000000 THEN 'rejected'
                WHEN EXISTS (FROM price_history p WHERE p.date = norm.date AND p.symbol = norm.symbol) THEN 'stored'
                ELSE 'new' END AS fate
    FROM norm
),
placed AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY date, symbol, fate ORDER BY received_at, batch_id) AS place FROM judged)
SELECT b.batch_id, COUNT(fate) AS delivered, COUNT(*) FILTER (fate = 'outside') AS outside_universe,
       COUNT(*) FILTER (fate = 'rejected') AS rejected, COUNT(*) FILTER (fate = 'stored') AS already_stored,
       COUNT(*) FILTER (fate = 'new' AND place = 1) AS inserted, COUNT(*) FILTER (fate = 'new' AND place > 1) AS repeated
FROM fetch_batches b LEFT JOIN placed p ON b.batch_id = p.batch_id GROUP BY b.batch_id

-- Feed rows of listed tickers in stored types, in DuckDB: exchange-local date,
-- symbol without '.NS', NaN as NULL, prices rounded from their decimal text,
-- volume truncated. Prices stay one digit wider than stored.
SELECT batch_id, received_at,
       DATE '1970-01-01' + CAST(floor((epoch_us(Date) + 19800000000) / 86400000000) AS INTEGER) AS date,
       replace(ticker, '.NS', '') AS symbol,
       TRY_CAST(CAST(CASE WHEN isnan(Open) THEN NULL ELSE Open END AS VARCHAR) AS DECIMAL(20,4)) AS open,
       TRY_CAST(CAST(CASE WHEN isnan(High) THEN NULL ELSE High END AS VARCHAR) AS DECIMAL(20,4)) AS high,
       TRY_CAST(CAST(CASE WHEN isnan(Low) THEN NULL ELSE Low END AS VARCHAR) AS DECIMAL(20,4)) AS low,
       TRY_CAST(CAST(CASE WHEN isnan(Close) THEN NULL ELSE Close END AS VARCHAR) AS DECIMAL(20,4)) AS close,
       TRY_CAST(trunc(CASE WHEN isnan(Volume) THEN NULL ELSE Volume END) AS BIGINT) AS volume
FROM bar_feed
WHERE ticker IN (SELECT ticker FROM watchlist)

-- Runs of market days without a usable bar, by listing every missing day of every ticker, in DuckDB.
WITH bars AS (
    SELECT symbol, date, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close FROM price_history
    UNION ALL
    SELECT replace(ticker, '.NS', ''), DATE '1970-01-01' + CAST(floor((epoch_us(Date) + 19800000000) / 86400000000) AS INTEGER), High, Low, Close
    FROM (SELECT ticker, Date, High, Low, Close FROM bar_feed
          UNION ALL SELECT e.ticker, Date, e.High, e.Low, e.Close FROM (SELECT Date, unnest(bars) AS e FROM wide_download))
),
usable AS (
    SELECT DISTINCT symbol, date FROM bars
    WHERE close > 0 AND high >= low AND NOT isnan(close) AND NOT isnan(high) AND NOT isnan(low) AND date IS NOT NULL
      AND symbol IN (SELECT replace(ticker, '.NS', '') FROM watchlist)
),
days AS (SELECT date, ROW_NUMBER() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM usable)),
tickers AS (
    SELECT t.ticker, replace(t.ticker, '.NS', '') AS symbol,
           COALESCE((SELECT MIN(date) FROM usable u WHERE u.symbol = replace(t.ticker, '.NS', '')), (SELECT MAX(date) - 364 FROM days)) AS since
    FROM (SELECT DISTINCT ticker FROM watchlist WHERE in_backfill AND ticker IS NOT NULL) t
),
missing AS (
    SELECT ticker, d.date, number - ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY d.date) AS run
    FROM tickers t JOIN days d ON d.date >= t.since
    WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.symbol = t.symbol AND u.date = d.date)
)
SELECT ticker, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS days FROM missing GROUP BY ticker, run

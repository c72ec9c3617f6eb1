-- Stored bars after the backfill append, in DuckDB: backfill-universe tickers
-- of the wide download with complete bars dated 2023-12-31 .. 2024-12-30.
WITH wide AS (
__WIDE_TO_LONG__
),
bars AS (
    SELECT DATE '1970-01-01' + CAST(floor((epoch_us(Date) + 19800000000) / 86400000000) AS INTEGER) AS date,
           replace(ticker, '.NS', '') AS symbol,
           TRY_CAST(CAST(Open AS VARCHAR) AS DECIMAL(12,4)) AS open,
           TRY_CAST(CAST(High AS VARCHAR) AS DECIMAL(12,4)) AS high,
           TRY_CAST(CAST(Low AS VARCHAR) AS DECIMAL(12,4)) AS low,
           TRY_CAST(CAST(Close AS VARCHAR) AS DECIMAL(12,4)) AS close,
           TRY_CAST(trunc(Volume) AS BIGINT) AS volume
    FROM wide
    WHERE ticker IN (SELECT ticker FROM watchlist WHERE in_backfill)
      AND Open IS NOT NULL AND NOT isnan(Open) AND High IS NOT NULL AND NOT isnan(High)
      AND Low IS NOT NULL AND NOT isnan(Low) AND Close IS NOT NULL AND NOT isnan(Close)
      AND Volume IS NOT NULL AND NOT isnan(Volume)
)
SELECT date, symbol, open, high, low, close, volume FROM price_history
UNION ALL
SELECT * FROM bars WHERE date >= DATE '2024-12-31' - 365 AND date < DATE '2024-12-31'

-- Long bars of the wide download, skipping tickers without any price, in DuckDB.
WITH long AS (
    SELECT e.ticker, w.Date, e.Open, e.High, e.Low, e.Close, e.Volume
    FROM (SELECT Date, unnest(bars) AS e FROM wide_download) w
),
valued AS (
    SELECT ticker FROM long GROUP BY ticker
    HAVING COUNT(*) FILTER (WHERE Open IS NOT NULL OR High IS NOT NULL OR Low IS NOT NULL
                                  OR Close IS NOT NULL) > 0
)
SELECT ticker, Date, Open, High, Low, Close, Volume FROM long WHERE ticker IN (SELECT ticker FROM valued)

-- Price and total return indexes, in DuckDB; products as sums of logarithms.
WITH held AS (
    SELECT date, symbol, close, CASE WHEN dividend > 0 THEN CAST(dividend AS DOUBLE) ELSE 0 END AS dividend,
           exp(SUM(ln(CASE WHEN split > 0 THEN CAST(split AS DOUBLE) ELSE 1 END)) OVER (PARTITION BY symbol ORDER BY date)) AS shares
    FROM unadjusted_bars
),
paid AS (SELECT *, SUM(dividend * shares) OVER (PARTITION BY symbol ORDER BY date) AS paid FROM held),
usable AS (
    SELECT date, symbol, close, close * shares AS value, paid - LAG(paid) OVER w AS cash, LAG(close * shares) OVER w AS before
    FROM paid WHERE close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT date, symbol, close, 100 * value / first_value(value) OVER w AS price_index,
       100 * exp(SUM(CASE WHEN before IS NULL THEN 0 ELSE ln((value + cash) / before) END) OVER w) AS total_return_index
FROM usable WINDOW w AS (PARTITION BY symbol ORDER BY date)

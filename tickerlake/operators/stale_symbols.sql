WITH syms AS (SELECT DISTINCT replace(ticker, '.NS', '') AS symbol FROM watchlist WHERE in_daily),
last AS (SELECT symbol, MAX(date) AS last_date FROM price_history GROUP BY symbol)
SELECT s.symbol, l.last_date
FROM syms s LEFT JOIN last l ON s.symbol = l.symbol
WHERE l.last_date IS NULL OR l.last_date < (SELECT MAX(date) FROM price_history)

SELECT ticker, replace(ticker, '.NS', '') AS symbol
FROM (SELECT ticker FROM bar_feed UNION SELECT ticker FROM watchlist) t
WHERE ticker IS NOT NULL

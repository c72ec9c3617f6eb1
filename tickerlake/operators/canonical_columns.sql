SELECT Date AS date, replace(ticker, '.NS', '') AS symbol, Open AS open, High AS high, Low AS low,
       Close AS close, Volume AS volume
FROM bar_feed

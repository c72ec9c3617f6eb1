SELECT * FROM bar_feed WHERE ticker IN (SELECT ticker FROM watchlist WHERE in_daily)

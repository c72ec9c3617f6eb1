-- Exchange-local (UTC+05:30) date of each distinct bar time, in DuckDB.
SELECT Date, DATE '1970-01-01' + CAST(floor((epoch_us(Date) + 19800000000) / 86400000000) AS INTEGER) AS trade_date
FROM (SELECT DISTINCT Date FROM bar_feed)

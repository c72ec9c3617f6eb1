WITH dated AS (
    SELECT f.batch_id, f.ticker, f.Close, b.as_of, b.days_back,
           DATE '1970-01-01' + CAST(floor((epoch_us(f.Date) + 19800000000) / 86400000000) AS INTEGER) AS date
    FROM bar_feed f JOIN fetch_batches b ON f.batch_id = b.batch_id
)
SELECT batch_id, ticker, date, Close FROM dated
WHERE date >= as_of - days_back AND date < as_of

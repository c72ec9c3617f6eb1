WITH norm AS (
__NORMALIZED__
),
delivered AS (SELECT DISTINCT batch_id, date, symbol, open, high, low, close, volume FROM norm)
SELECT d.batch_id, d.date, d.symbol, p.close AS stored_close, CAST(d.close AS DECIMAL(12,4)) AS delivered_close
FROM delivered d JOIN price_history p ON d.date = p.date AND d.symbol = p.symbol
WHERE d.open IS DISTINCT FROM p.open OR d.high IS DISTINCT FROM p.high OR d.low IS DISTINCT FROM p.low
   OR d.close IS DISTINCT FROM p.close OR d.volume IS DISTINCT FROM p.volume

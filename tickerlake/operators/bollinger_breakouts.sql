WITH ind AS (
__INDICATORS__
)
SELECT date, symbol, close, bb_upper, bb_lower,
       CASE WHEN close > bb_upper THEN 'above' ELSE 'below' END AS side
FROM ind
WHERE bb_upper IS NOT NULL AND bb_lower IS NOT NULL AND (close > bb_upper OR close < bb_lower)

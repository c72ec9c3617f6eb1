WITH staged AS (
    SELECT * FROM price_history
    WHERE close > 0 AND high >= low AND date IS NOT NULL AND symbol IS NOT NULL
)
SELECT symbol, date, close, volume FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM staged
) WHERE rn = 1

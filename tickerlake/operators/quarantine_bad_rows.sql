WITH tagged AS (
    SELECT batch_id, ticker, Date,
           list_filter([
               CASE WHEN (Open <= 0 AND NOT isnan(Open)) OR (High <= 0 AND NOT isnan(High))
                         OR (Low <= 0 AND NOT isnan(Low)) OR (Close <= 0 AND NOT isnan(Close)) THEN 'positive_prices' END,
               CASE WHEN High < Low AND NOT isnan(High) AND NOT isnan(Low) THEN 'high_low' END,
               CASE WHEN Date IS NULL OR ticker IS NULL OR Close IS NULL OR isnan(Close) THEN 'critical_nulls' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM bar_feed
)
SELECT * FROM tagged WHERE len(reasons) > 0

-- Returns in the 5 and 20 bars after each signal, in DuckDB.
WITH ind AS (
__INDICATORS__
),
ahead AS (
    SELECT h.horizon, rsi_signal, trend_signal, close, LEAD(close, h.horizon) OVER (PARTITION BY h.horizon, symbol ORDER BY date) AS later
    FROM ind, (VALUES (5), (20)) h(horizon)
),
labelled AS (
    SELECT 'rsi_signal' AS signal_type, rsi_signal AS signal, horizon, close, later FROM ahead
    UNION ALL
    SELECT 'trend_signal', trend_signal, horizon, close, later FROM ahead
)
SELECT signal_type, signal, horizon, COUNT(*) AS bars, COUNT(*) FILTER (later > close) AS winners,
       AVG((CAST(later AS DOUBLE) - close) / close * 100) AS mean_return_pct
FROM labelled WHERE later IS NOT NULL GROUP BY ALL

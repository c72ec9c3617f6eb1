-- One quality line per fetch batch, in DuckDB. Missing means NULL or NaN.
WITH per_batch AS (
    SELECT batch_id,
           COUNT(*) AS n,
           COUNT(DISTINCT replace(ticker, '.NS', '')) AS syms,
           COUNT(*) FILTER (WHERE (Open <= 0 AND NOT isnan(Open)) OR (High <= 0 AND NOT isnan(High))
                               OR (Low <= 0 AND NOT isnan(Low)) OR (Close <= 0 AND NOT isnan(Close))) AS pos,
           COUNT(*) FILTER (WHERE High < Low AND NOT isnan(High) AND NOT isnan(Low)) AS hl,
           COUNT(*) FILTER (WHERE Date IS NULL OR ticker IS NULL OR Close IS NULL OR isnan(Close)) AS crit
    FROM bar_feed GROUP BY batch_id
)
SELECT b.batch_id, b.kind,
       CAST(coalesce(n, 0) AS BIGINT) AS rows,
       CAST(coalesce(syms, 0) AS BIGINT) AS symbols,
       CAST(coalesce(pos, 0) AS BIGINT) AS positive_prices,
       CAST(coalesce(hl, 0) AS BIGINT) AS high_low,
       CAST(coalesce(crit, 0) AS BIGINT) AS critical_nulls,
       coalesce(n, 0) > 0 AND coalesce(pos, 0) = 0 AND coalesce(hl, 0) = 0 AND coalesce(crit, 0) = 0 AS passed
FROM fetch_batches b LEFT JOIN per_batch p ON b.batch_id = p.batch_id

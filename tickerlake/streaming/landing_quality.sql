-- Rows, bad rows and late rows per UTC landing day, in DuckDB.
WITH tagged AS (
    SELECT DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS landing_date,
           DATE '1970-01-01' + CAST(floor((epoch_us(Date) + 19800000000) / 86400000000) AS INTEGER) AS bar_date,
           ((Open <= 0 AND NOT isnan(Open)) OR (High <= 0 AND NOT isnan(High))
             OR (Low <= 0 AND NOT isnan(Low)) OR (Close <= 0 AND NOT isnan(Close))) AS pos,
           (High < Low AND NOT isnan(High) AND NOT isnan(Low)) AS hl,
           (Date IS NULL OR ticker IS NULL OR Close IS NULL OR isnan(Close)) AS crit
    FROM bar_feed
)
SELECT landing_date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE coalesce(pos, false) OR coalesce(hl, false) OR crit) AS BIGINT) AS bad_rows,
       CAST(COUNT(*) FILTER (WHERE landing_date - bar_date > 7) AS BIGINT) AS late_rows
FROM tagged GROUP BY landing_date

SELECT CAST(COUNT(*) AS BIGINT) AS rows FROM price_history

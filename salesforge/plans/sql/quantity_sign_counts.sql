SELECT CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS negative, CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero,
       CAST(count(*) FILTER (WHERE quantity > 0) AS BIGINT) AS positive, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS "null",
       100.0 * count(*) FILTER (WHERE quantity = 0) / count(*) AS zero_percent, 100.0 * count(*) FILTER (WHERE quantity > 0) / count(*) AS positive_percent
FROM sales_feed

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL)
SELECT 'month' AS part, CAST(month(date) AS INTEGER) AS value, avg(quantity) AS mean, CAST(count(*) AS BIGINT) AS rows FROM s GROUP BY 2
UNION ALL
SELECT 'quarter', CAST(quarter(date) AS INTEGER), avg(quantity), CAST(count(*) AS BIGINT) FROM s GROUP BY 2

WITH s AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, quantity, loaded_at FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
g AS (SELECT month, CAST(12 * (year(loaded_at) - year(month)) + month(loaded_at) - month(month) AS INTEGER) AS lag_months, count(*) AS rows, sum(quantity) AS quantity FROM s GROUP BY 1, 2)
SELECT month, lag_months, CAST(rows AS BIGINT) AS rows, quantity, rows / sum(rows) OVER (PARTITION BY month) AS share_of_month FROM g

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
g AS (SELECT CAST(year(month) AS INTEGER) AS year, coalesce(sum(quantity), 0.0) AS total FROM s GROUP BY 1)
SELECT year, total, CASE WHEN lag(total) OVER (ORDER BY year) <> 0 THEN 100.0 * (total - lag(total) OVER (ORDER BY year)) / lag(total) OVER (ORDER BY year) END AS growth FROM g

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
g AS (SELECT month, coalesce(sum(quantity), 0.0) AS total FROM s GROUP BY 1),
h AS (SELECT month, total, CASE WHEN lag(total) OVER (ORDER BY month) <> 0 THEN 100.0 * (total - lag(total) OVER (ORDER BY month)) / lag(total) OVER (ORDER BY month) END AS growth FROM g)
SELECT month, total, growth, CASE WHEN count(growth) OVER w = 3 THEN avg(growth) OVER w END AS growth_ma_3 FROM h
WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)

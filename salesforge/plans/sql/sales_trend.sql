WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
g AS (SELECT month, coalesce(sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END), 0.0) AS total FROM s GROUP BY month)
SELECT month, total, CASE WHEN count(total) OVER w = 3 THEN avg(total) OVER w END AS ma_3 FROM g
WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)

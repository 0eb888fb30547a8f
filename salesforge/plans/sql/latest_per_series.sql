WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
g AS (SELECT market, product_code, month, sum(quantity) AS q, count(quantity) AS nn FROM s GROUP BY 1, 2, 3)
SELECT market, product_code, max(month) AS last_month, max(month) FILTER (WHERE nn > 0) AS last_value_month, arg_max(q, month) FILTER (WHERE nn > 0) AS last_value FROM g GROUP BY 1, 2

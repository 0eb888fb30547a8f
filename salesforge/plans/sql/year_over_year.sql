WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
y AS (SELECT DISTINCT year(date) AS year FROM s),
m AS (SELECT unnest(range(1, 13)) AS month_of_year),
g AS (SELECT month(date) AS month_of_year, year(date) AS year, sum(quantity) AS total FROM s GROUP BY 1, 2)
SELECT CAST(m.month_of_year AS INTEGER) AS month_of_year, CAST(y.year AS INTEGER) AS year, g.total FROM y CROSS JOIN m LEFT JOIN g ON g.year = y.year AND g.month_of_year = m.month_of_year

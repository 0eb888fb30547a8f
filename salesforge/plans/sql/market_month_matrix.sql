WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
t AS (SELECT market, coalesce(sum(quantity), 0.0) AS total FROM s GROUP BY market),
k AS (SELECT market FROM (SELECT market, row_number() OVER (ORDER BY total DESC, market) AS rk FROM t) WHERE rk <= 15),
m AS (SELECT unnest(range(1, 13)) AS month_of_year),
g AS (SELECT market, month(date) AS month_of_year, sum(quantity) AS total FROM s GROUP BY 1, 2)
SELECT k.market, CAST(m.month_of_year AS INTEGER) AS month_of_year, g.total FROM k CROSS JOIN m LEFT JOIN g ON g.market = k.market AND g.month_of_year = m.month_of_year

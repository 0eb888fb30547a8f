WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS period FROM s),
g AS (SELECT month AS period, coalesce(sum(quantity), 0.0) AS total FROM s GROUP BY 1)
SELECT 'month' AS grain, m.period, coalesce(g.total, 0.0) AS total FROM m LEFT JOIN g USING (period)
UNION ALL
SELECT 'year', CAST(date_trunc('year', month) AS DATE), coalesce(sum(quantity), 0.0) FROM s GROUP BY 2

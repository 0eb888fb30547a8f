WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
g AS (SELECT month(date) AS m, avg(quantity) AS mean FROM s GROUP BY 1 HAVING avg(quantity) IS NOT NULL)
SELECT CAST(arg_min(m, (-mean, m)) AS INTEGER) AS peak_month, max(mean) AS peak_mean,
       CAST(arg_min(m, (mean, m)) AS INTEGER) AS low_month, min(mean) AS low_mean,
       100.0 * (max(mean) - min(mean)) / nullif(avg(mean), 0) AS variation FROM g

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), a AS (SELECT max(date) AS as_of FROM sales_feed), n AS (SELECT * FROM product_master WHERE start_production_date >= (SELECT as_of FROM a) - INTERVAL 730 DAY),
t AS (SELECT product_code, coalesce(sum(quantity), 0.0) AS total FROM s WHERE product_code IN (SELECT product_code FROM n) GROUP BY 1)
SELECT CAST((SELECT count(*) FROM n) AS BIGINT) AS new_products, CAST(count(*) AS BIGINT) AS with_sales, avg(total) AS mean, stddev_samp(total) AS std, min(total) AS min,
  quantile_cont(total, 0.25) AS p25, quantile_cont(total, 0.5) AS p50, quantile_cont(total, 0.75) AS p75, max(total) AS max FROM t

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
t AS (SELECT product_code, coalesce(sum(quantity), 0.0) AS quantity FROM s GROUP BY product_code),
c AS (SELECT product_code, quantity,
        100.0 * sum(quantity) OVER (ORDER BY quantity DESC, product_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(sum(quantity) OVER (), 0) AS cumsum_pct FROM t),
k AS (SELECT quantity, CASE WHEN cumsum_pct <= 80 THEN 'A' WHEN cumsum_pct <= 95 THEN 'B' ELSE 'C' END AS ABC_class FROM c),
g AS (SELECT ABC_class, count(*) AS skus, sum(quantity) AS quantity FROM k GROUP BY ABC_class)
SELECT ABC_class, CAST(skus AS BIGINT) AS skus, round_even(quantity * 100, 0) / 100 AS quantity,
       round_even(100.0 * skus / (SELECT count(*) FROM k) * 100, 0) / 100 AS sku_pct,
       round_even(100.0 * quantity / nullif((SELECT sum(quantity) FROM k), 0) * 100, 0) / 100 AS qty_pct
FROM g

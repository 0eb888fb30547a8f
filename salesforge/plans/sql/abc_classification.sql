WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
t AS (SELECT product_code, coalesce(sum(quantity), 0.0) AS quantity FROM s GROUP BY product_code),
c AS (SELECT product_code, quantity,
        100.0 * sum(quantity) OVER (ORDER BY quantity DESC, product_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(sum(quantity) OVER (), 0) AS cumsum_pct,
        row_number() OVER (ORDER BY quantity DESC, product_code) AS rank FROM t)
SELECT product_code, quantity, cumsum_pct,
       CASE WHEN cumsum_pct <= 80 THEN 'A' WHEN cumsum_pct <= 95 THEN 'B' ELSE 'C' END AS ABC_class,
       CAST(rank AS BIGINT) AS rank
FROM c

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
t AS (SELECT product_code, coalesce(sum(quantity), 0.0) AS quantity FROM s GROUP BY product_code),
c AS (SELECT quantity,
        100.0 * sum(quantity) OVER (ORDER BY quantity DESC, product_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / nullif(sum(quantity) OVER (), 0) AS cumsum_pct,
        row_number() OVER (ORDER BY quantity DESC, product_code) AS rank FROM t)
SELECT CAST(count(*) AS BIGINT) AS skus,
       CAST(count(*) FILTER (WHERE cumsum_pct <= 80) AS BIGINT) AS skus_for_80,
       100.0 * count(*) FILTER (WHERE cumsum_pct <= 80) / count(*) AS pct_skus_for_80,
       max(cumsum_pct) FILTER (WHERE rank = least(100, (SELECT count(*) FROM t))) AS top100_pct
FROM c

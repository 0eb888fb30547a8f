WITH s AS (SELECT DISTINCT product_code FROM sales_feed WHERE product_code IS NOT NULL),
m AS (SELECT DISTINCT product_code FROM product_master WHERE product_code IS NOT NULL)
SELECT 'sales_only' AS side, CAST(count(*) AS BIGINT) AS codes FROM s WHERE product_code NOT IN (SELECT product_code FROM m)
UNION ALL SELECT 'master_only', CAST(count(*) AS BIGINT) FROM m WHERE product_code NOT IN (SELECT product_code FROM s)
UNION ALL SELECT 'both', CAST(count(*) AS BIGINT) FROM s WHERE product_code IN (SELECT product_code FROM m)

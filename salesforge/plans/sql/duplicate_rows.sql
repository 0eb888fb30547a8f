SELECT 'sales_feed' AS "table", CAST((SELECT count(*) FROM sales_feed) AS BIGINT) AS rows, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM sales_feed)) AS BIGINT) AS distinct_rows, CAST((SELECT count(*) FROM sales_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_feed)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'product_master', CAST((SELECT count(*) FROM product_master) AS BIGINT), CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS BIGINT), CAST((SELECT count(*) FROM product_master) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_master)) AS BIGINT)

WITH j AS (SELECT f.product_code, m.category FROM sales_feed f LEFT JOIN product_master m ON f.product_code = m.product_code)
SELECT CAST((SELECT count(*) FROM sales_feed) AS BIGINT) AS rows_before, CAST((SELECT count(*) FROM j) AS BIGINT) AS rows_after,
       CAST((SELECT count(DISTINCT product_code) FROM j WHERE category IS NULL AND product_code IS NOT NULL) AS BIGINT) AS products_without_category

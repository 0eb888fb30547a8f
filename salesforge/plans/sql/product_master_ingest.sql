WITH d AS (SELECT DISTINCT * FROM product_master)
SELECT * FROM d WHERE product_code IN (SELECT product_code FROM d GROUP BY product_code HAVING count(*) = 1)

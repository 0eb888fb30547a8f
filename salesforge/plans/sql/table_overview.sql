SELECT 'sales_feed' AS "table", CAST(p AS INTEGER) AS position, c AS "column", t AS data_type, (SELECT count(*) FROM sales_feed) AS table_rows, 5 AS table_columns
FROM (VALUES (1, 'market', 'string'), (2, 'product_code', 'string'), (3, 'date', 'date'), (4, 'quantity', 'double'), (5, 'loaded_at', 'timestamp')) v(p, c, t)
UNION ALL
SELECT 'product_master', CAST(p AS INTEGER), c, t, (SELECT count(*) FROM product_master), 10
FROM (VALUES (1, 'product_code', 'string'), (2, 'business_line_code', 'string'), (3, 'sector', 'string'), (4, 'business_line', 'string'), (5, 'category', 'string'),
             (6, 'structure_code', 'string'), (7, 'brand', 'string'), (8, 'factory', 'string'), (9, 'start_production_date', 'date'), (10, 'end_production_date', 'date')) v(p, c, t)

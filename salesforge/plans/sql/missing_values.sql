WITH c AS (
  SELECT 'sales_feed' AS "table", 'market' AS "column", 1 AS pos, count(*) FILTER (WHERE market IS NULL) AS nulls, count(*) AS n FROM sales_feed
  UNION ALL
  SELECT 'sales_feed' AS "table", 'product_code' AS "column", 2 AS pos, count(*) FILTER (WHERE product_code IS NULL) AS nulls, count(*) AS n FROM sales_feed
  UNION ALL
  SELECT 'sales_feed' AS "table", 'date' AS "column", 3 AS pos, count(*) FILTER (WHERE date IS NULL) AS nulls, count(*) AS n FROM sales_feed
  UNION ALL
  SELECT 'sales_feed' AS "table", 'quantity' AS "column", 4 AS pos, count(*) FILTER (WHERE quantity IS NULL) AS nulls, count(*) AS n FROM sales_feed
  UNION ALL
  SELECT 'sales_feed' AS "table", 'loaded_at' AS "column", 5 AS pos, count(*) FILTER (WHERE loaded_at IS NULL) AS nulls, count(*) AS n FROM sales_feed
  UNION ALL
  SELECT 'product_master' AS "table", 'product_code' AS "column", 1 AS pos, count(*) FILTER (WHERE product_code IS NULL) AS nulls, count(*) AS n FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'business_line_code' AS "column", 2 AS pos, count(*) FILTER (WHERE business_line_code IS NULL) AS nulls, count(*) AS n FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'sector' AS "column", 3 AS pos, count(*) FILTER (WHERE sector IS NULL) AS nulls, count(*) AS n FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'business_line' AS "column", 4 AS pos, count(*) FILTER (WHERE business_line IS NULL) AS nulls, count(*) AS n FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'category' AS "column", 5 AS pos, count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) AS n FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'structure_code' AS "column", 6 AS pos, count(*) FILTER (WHERE structure_code IS NULL) AS nulls, count(*) AS n FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'brand' AS "column", 7 AS pos, count(*) FILTER (WHERE brand IS NULL) AS nulls, count(*) AS n FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'factory' AS "column", 8 AS pos, count(*) FILTER (WHERE factory IS NULL) AS nulls, count(*) AS n FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'start_production_date' AS "column", 9 AS pos, count(*) FILTER (WHERE start_production_date IS NULL) AS nulls, count(*) AS n FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'end_production_date' AS "column", 10 AS pos, count(*) FILTER (WHERE end_production_date IS NULL) AS nulls, count(*) AS n FROM product_master
)
SELECT "table", "column", CAST(nulls AS BIGINT) AS nulls, 100.0 * nulls / n AS percent, CAST(row_number() OVER (PARTITION BY "table" ORDER BY nulls DESC, pos) AS INTEGER) AS rank FROM c WHERE nulls > 0

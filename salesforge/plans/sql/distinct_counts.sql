SELECT * FROM (
  SELECT 'sales_feed' AS "table", 'market' AS "column", CAST(count(DISTINCT market) AS BIGINT) AS "distinct" FROM sales_feed
  UNION ALL
  SELECT 'sales_feed' AS "table", 'product_code' AS "column", CAST(count(DISTINCT product_code) AS BIGINT) AS "distinct" FROM sales_feed
  UNION ALL
  SELECT 'sales_feed' AS "table", 'date' AS "column", CAST(count(DISTINCT date) AS BIGINT) AS "distinct" FROM sales_feed
  UNION ALL
  SELECT 'sales_feed' AS "table", 'quantity' AS "column", CAST(count(DISTINCT quantity) AS BIGINT) AS "distinct" FROM sales_feed
  UNION ALL
  SELECT 'sales_feed' AS "table", 'loaded_at' AS "column", CAST(count(DISTINCT loaded_at) AS BIGINT) AS "distinct" FROM sales_feed
  UNION ALL
  SELECT 'product_master' AS "table", 'product_code' AS "column", CAST(count(DISTINCT product_code) AS BIGINT) AS "distinct" FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'business_line_code' AS "column", CAST(count(DISTINCT business_line_code) AS BIGINT) AS "distinct" FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'sector' AS "column", CAST(count(DISTINCT sector) AS BIGINT) AS "distinct" FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'business_line' AS "column", CAST(count(DISTINCT business_line) AS BIGINT) AS "distinct" FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'category' AS "column", CAST(count(DISTINCT category) AS BIGINT) AS "distinct" FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'structure_code' AS "column", CAST(count(DISTINCT structure_code) AS BIGINT) AS "distinct" FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'brand' AS "column", CAST(count(DISTINCT brand) AS BIGINT) AS "distinct" FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'factory' AS "column", CAST(count(DISTINCT factory) AS BIGINT) AS "distinct" FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'start_production_date' AS "column", CAST(count(DISTINCT start_production_date) AS BIGINT) AS "distinct" FROM product_master
  UNION ALL
  SELECT 'product_master' AS "table", 'end_production_date' AS "column", CAST(count(DISTINCT end_production_date) AS BIGINT) AS "distinct" FROM product_master
)

WITH n AS (
  SELECT 'sales_feed' AS "table", 'quantity' AS "column", count(quantity) AS count, avg(quantity) AS mean, stddev_samp(quantity) AS std, min(quantity) AS min, quantile_cont(quantity, 0.25) AS p25, quantile_cont(quantity, 0.5) AS p50, quantile_cont(quantity, 0.75) AS p75, max(quantity) AS max FROM sales_feed),
t AS (
  SELECT 'sales_feed' AS "table", 'market' AS "column", (SELECT count(market) FROM sales_feed) AS count, (SELECT count(DISTINCT market) FROM sales_feed) AS dist, (SELECT market FROM sales_feed WHERE market IS NOT NULL GROUP BY market ORDER BY count(*) DESC, market LIMIT 1) AS top, (SELECT count(*) FROM sales_feed WHERE market IS NOT NULL GROUP BY market ORDER BY count(*) DESC, market LIMIT 1) AS freq
  UNION ALL
  SELECT 'sales_feed' AS "table", 'product_code' AS "column", (SELECT count(product_code) FROM sales_feed) AS count, (SELECT count(DISTINCT product_code) FROM sales_feed) AS dist, (SELECT product_code FROM sales_feed WHERE product_code IS NOT NULL GROUP BY product_code ORDER BY count(*) DESC, product_code LIMIT 1) AS top, (SELECT count(*) FROM sales_feed WHERE product_code IS NOT NULL GROUP BY product_code ORDER BY count(*) DESC, product_code LIMIT 1) AS freq
  UNION ALL
  SELECT 'product_master' AS "table", 'product_code' AS "column", (SELECT count(product_code) FROM product_master) AS count, (SELECT count(DISTINCT product_code) FROM product_master) AS dist, (SELECT product_code FROM product_master WHERE product_code IS NOT NULL GROUP BY product_code ORDER BY count(*) DESC, product_code LIMIT 1) AS top, (SELECT count(*) FROM product_master WHERE product_code IS NOT NULL GROUP BY product_code ORDER BY count(*) DESC, product_code LIMIT 1) AS freq
  UNION ALL
  SELECT 'product_master' AS "table", 'business_line_code' AS "column", (SELECT count(business_line_code) FROM product_master) AS count, (SELECT count(DISTINCT business_line_code) FROM product_master) AS dist, (SELECT business_line_code FROM product_master WHERE business_line_code IS NOT NULL GROUP BY business_line_code ORDER BY count(*) DESC, business_line_code LIMIT 1) AS top, (SELECT count(*) FROM product_master WHERE business_line_code IS NOT NULL GROUP BY business_line_code ORDER BY count(*) DESC, business_line_code LIMIT 1) AS freq
  UNION ALL
  SELECT 'product_master' AS "table", 'sector' AS "column", (SELECT count(sector) FROM product_master) AS count, (SELECT count(DISTINCT sector) FROM product_master) AS dist, (SELECT sector FROM product_master WHERE sector IS NOT NULL GROUP BY sector ORDER BY count(*) DESC, sector LIMIT 1) AS top, (SELECT count(*) FROM product_master WHERE sector IS NOT NULL GROUP BY sector ORDER BY count(*) DESC, sector LIMIT 1) AS freq
  UNION ALL
  SELECT 'product_master' AS "table", 'business_line' AS "column", (SELECT count(business_line) FROM product_master) AS count, (SELECT count(DISTINCT business_line) FROM product_master) AS dist, (SELECT business_line FROM product_master WHERE business_line IS NOT NULL GROUP BY business_line ORDER BY count(*) DESC, business_line LIMIT 1) AS top, (SELECT count(*) FROM product_master WHERE business_line IS NOT NULL GROUP BY business_line ORDER BY count(*) DESC, business_line LIMIT 1) AS freq
  UNION ALL
  SELECT 'product_master' AS "table", 'category' AS "column", (SELECT count(category) FROM product_master) AS count, (SELECT count(DISTINCT category) FROM product_master) AS dist, (SELECT category FROM product_master WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top, (SELECT count(*) FROM product_master WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS freq
  UNION ALL
  SELECT 'product_master' AS "table", 'structure_code' AS "column", (SELECT count(structure_code) FROM product_master) AS count, (SELECT count(DISTINCT structure_code) FROM product_master) AS dist, (SELECT structure_code FROM product_master WHERE structure_code IS NOT NULL GROUP BY structure_code ORDER BY count(*) DESC, structure_code LIMIT 1) AS top, (SELECT count(*) FROM product_master WHERE structure_code IS NOT NULL GROUP BY structure_code ORDER BY count(*) DESC, structure_code LIMIT 1) AS freq
  UNION ALL
  SELECT 'product_master' AS "table", 'brand' AS "column", (SELECT count(brand) FROM product_master) AS count, (SELECT count(DISTINCT brand) FROM product_master) AS dist, (SELECT brand FROM product_master WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1) AS top, (SELECT count(*) FROM product_master WHERE brand IS NOT NULL GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1) AS freq
  UNION ALL
  SELECT 'product_master' AS "table", 'factory' AS "column", (SELECT count(factory) FROM product_master) AS count, (SELECT count(DISTINCT factory) FROM product_master) AS dist, (SELECT factory FROM product_master WHERE factory IS NOT NULL GROUP BY factory ORDER BY count(*) DESC, factory LIMIT 1) AS top, (SELECT count(*) FROM product_master WHERE factory IS NOT NULL GROUP BY factory ORDER BY count(*) DESC, factory LIMIT 1) AS freq
)
SELECT "table", "column", CAST(count AS BIGINT) AS count, mean, std, min, p25, p50, p75, max, CAST(NULL AS BIGINT) AS "distinct", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq FROM n
UNION ALL
SELECT "table", "column", CAST(count AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL, NULL, CASE WHEN count > 0 THEN CAST(dist AS BIGINT) END, top, CAST(freq AS BIGINT) FROM t

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code),
p AS (SELECT CAST(date_diff('month', min(month), max(month)) + 1 AS BIGINT) AS periods FROM e),
c AS (
  SELECT 'sku' AS level, (SELECT count(*) FROM (SELECT DISTINCT market, product_code FROM e)) AS combinations,
         (SELECT count(*) FROM (SELECT DISTINCT market, product_code, month FROM e WHERE market IS NOT NULL AND product_code IS NOT NULL)) AS actual
  UNION ALL
  SELECT 'category', (SELECT count(*) FROM (SELECT DISTINCT market, category FROM e)),
         (SELECT count(*) FROM (SELECT DISTINCT market, category, month FROM e WHERE market IS NOT NULL AND category IS NOT NULL))
  UNION ALL
  SELECT 'brand', (SELECT count(*) FROM (SELECT DISTINCT market, brand FROM e)),
         (SELECT count(*) FROM (SELECT DISTINCT market, brand, month FROM e WHERE market IS NOT NULL AND brand IS NOT NULL)))
SELECT level, CAST(combinations AS BIGINT) AS combinations, periods, CAST(combinations * periods AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       CAST(combinations * periods - actual AS BIGINT) AS missing, 100.0 * (combinations * periods - actual) / (combinations * periods) AS missing_percent,
       1 - actual / (combinations * periods) AS sparsity
FROM c, p

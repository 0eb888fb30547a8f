WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code),
v AS (SELECT 'market' AS dimension, market AS value, quantity FROM e UNION ALL
      SELECT 'category', category, quantity FROM e UNION ALL
      SELECT 'factory', factory, quantity FROM e UNION ALL
      SELECT 'brand', brand, quantity FROM e UNION ALL
      SELECT 'business_line_code', business_line_code, quantity FROM e),
t AS (SELECT dimension, value, coalesce(sum(quantity), 0.0) AS total FROM v WHERE value IS NOT NULL GROUP BY dimension, value),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY total DESC, value) AS rank FROM t),
k AS (SELECT * FROM r WHERE rank <= CASE WHEN dimension = 'business_line_code' THEN 10 ELSE 15 END)
SELECT dimension, value, CAST(rank AS INTEGER) AS rank, total, 100.0 * total / nullif(sum(total) OVER (PARTITION BY dimension), 0) AS share FROM k

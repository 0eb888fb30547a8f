WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code),
v AS (SELECT 'market' AS dimension, market AS value, quantity FROM e UNION ALL
      SELECT 'category', category, quantity FROM e UNION ALL
      SELECT 'factory', factory, quantity FROM e UNION ALL
      SELECT 'brand', brand, quantity FROM e),
t AS (SELECT dimension, value, coalesce(sum(quantity), 0.0) AS total FROM v WHERE value IS NOT NULL GROUP BY dimension, value),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY total DESC, value) AS rank, CASE WHEN dimension = 'market' THEN 10 ELSE 5 END AS k FROM t),
d AS (SELECT dimension, sum(total) AS grand, sum(total) FILTER (WHERE rank <= k) AS kept, max(k) AS k FROM r GROUP BY dimension),
u AS (SELECT dimension, value, rank, total FROM r WHERE rank <= k
      UNION ALL SELECT dimension, 'Other', k + 1, grand - kept FROM d)
SELECT u.dimension, u.value, CAST(u.rank AS INTEGER) AS rank, u.total, 100.0 * u.total / nullif(d.grand, 0) AS share FROM u JOIN d USING (dimension)

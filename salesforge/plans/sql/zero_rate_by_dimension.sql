WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code),
v AS (SELECT 'market' AS dimension, market AS value, quantity FROM e UNION ALL SELECT 'category', category, quantity FROM e),
g AS (SELECT dimension, value, count(*) AS rows, count(*) FILTER (WHERE quantity = 0) AS zero_rows FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT dimension, value, CAST(rows AS BIGINT) AS rows, CAST(zero_rows AS BIGINT) AS zero_rows, 100.0 * zero_rows / rows AS zero_rate,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY 100.0 * zero_rows / rows DESC, value) AS INTEGER) AS rank FROM g

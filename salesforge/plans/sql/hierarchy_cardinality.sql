WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code)
SELECT 'business_line_code' AS level, CAST(count(DISTINCT business_line_code) AS BIGINT) AS "distinct" FROM e
UNION ALL SELECT 'sector', CAST(count(DISTINCT sector) AS BIGINT) FROM e
UNION ALL SELECT 'business_line', CAST(count(DISTINCT business_line) AS BIGINT) FROM e
UNION ALL SELECT 'category', CAST(count(DISTINCT category) AS BIGINT) FROM e
UNION ALL SELECT 'structure', CAST(count(DISTINCT structure) AS BIGINT) FROM e
UNION ALL SELECT 'product_code', CAST(count(DISTINCT product_code) AS BIGINT) FROM e

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code),
l AS (SELECT business_line_code, sector, category, coalesce(sum(quantity), 0.0) AS total FROM e
      WHERE business_line_code IS NOT NULL AND sector IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3 HAVING coalesce(sum(quantity), 0.0) > 0)
SELECT 'category' AS level, business_line_code, sector, category, total FROM l
UNION ALL SELECT 'sector', business_line_code, sector, NULL, sum(total) FROM l GROUP BY 2, 3
UNION ALL SELECT 'business_line_code', business_line_code, NULL, NULL, sum(total) FROM l GROUP BY 2

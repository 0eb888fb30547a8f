WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code),
g AS (SELECT factory, coalesce(sum(quantity), 0.0) AS total, count(DISTINCT product_code) AS skus FROM e WHERE factory IS NOT NULL GROUP BY factory),
r AS (SELECT factory, total, CAST(skus AS BIGINT) AS skus, total / skus AS qty_per_sku FROM g)
SELECT *, CAST(row_number() OVER (ORDER BY qty_per_sku DESC, factory) AS INTEGER) AS rank FROM r ORDER BY rank LIMIT 15

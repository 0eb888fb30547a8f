WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code),
ra AS (SELECT category FROM (SELECT category, row_number() OVER (ORDER BY coalesce(sum(quantity), 0.0) DESC, category) AS rk FROM e WHERE category IS NOT NULL GROUP BY category) WHERE rk <= 10),
ca AS (SELECT market FROM (SELECT market, row_number() OVER (ORDER BY coalesce(sum(quantity), 0.0) DESC, market) AS rk FROM e WHERE market IS NOT NULL GROUP BY market) WHERE rk <= 10),
g AS (SELECT category, market, sum(quantity) AS total FROM e GROUP BY 1, 2)
SELECT ra.category, ca.market, coalesce(g.total, 0.0) AS total FROM ra CROSS JOIN ca LEFT JOIN g ON g.category = ra.category AND g.market = ca.market

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code),
m AS (SELECT category, month(date) AS mo, avg(quantity) AS mean FROM e WHERE category IS NOT NULL GROUP BY 1, 2),
g AS (SELECT category, CAST(count(mean) AS BIGINT) AS months, CASE WHEN avg(mean) > 0 THEN stddev_samp(mean) / avg(mean) END AS strength FROM m GROUP BY 1)
SELECT category, months, strength, CAST(row_number() OVER (ORDER BY strength DESC NULLS LAST, category) AS INTEGER) AS rank FROM g

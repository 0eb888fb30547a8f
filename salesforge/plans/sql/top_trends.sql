WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code),
v AS (SELECT 'market' AS dimension, market AS value, month, quantity FROM e UNION ALL SELECT 'category', category, month, quantity FROM e),
t AS (SELECT dimension, value, coalesce(sum(quantity), 0.0) AS total FROM v WHERE value IS NOT NULL GROUP BY dimension, value),
k AS (SELECT dimension, value FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY total DESC, value) AS rk FROM t) WHERE rk <= 5),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM e),
agg AS (SELECT dimension, value, month, sum(quantity) AS total FROM v GROUP BY ALL)
SELECT k.dimension, k.value, m.month, agg.total FROM k CROSS JOIN m LEFT JOIN agg ON agg.dimension = k.dimension AND agg.value = k.value AND agg.month = m.month

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code),
g AS (SELECT brand, coalesce(sum(quantity), 0.0) AS total, avg(quantity) AS mean,  count(quantity) AS records, count(DISTINCT product_code) AS skus, count(DISTINCT market) AS markets FROM e WHERE brand IS NOT NULL GROUP BY brand)
SELECT brand, round_even(total * 100, 0) / 100 AS total, round_even(mean * 100, 0) / 100 AS mean,  CAST(records AS BIGINT) AS records, CAST(skus AS BIGINT) AS skus, CAST(markets AS BIGINT) AS markets,
       round_even(100.0 * total / nullif(sum(total) OVER (), 0) * 100, 0) / 100 AS percent,
       CAST(row_number() OVER (ORDER BY total DESC, brand) AS INTEGER) AS rank
FROM g

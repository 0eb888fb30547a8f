WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code), act AS (SELECT product_code, coalesce(sum(quantity), 0.0) AS total, avg(quantity) AS mean, CAST(count(quantity) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero_count,
  min(date) AS first_sale, max(date) AS last_sale, CAST(count(DISTINCT month) AS BIGINT) AS active_months, CAST(count(DISTINCT market) AS BIGINT) AS markets,
  round_even(100.0 * count(DISTINCT month) / nullif((SELECT date_diff('day', min(date), max(date)) FROM e) / 30.44, 0) * 100, 0) / 100 AS activity_rate,
  round_even(100.0 * count(*) FILTER (WHERE quantity = 0) / nullif(count(quantity), 0) * 100, 0) / 100 AS zero_rate FROM e GROUP BY product_code)
SELECT CAST(count(*) AS BIGINT) AS skus, CAST(count(*) FILTER (WHERE activity_rate >= 95) AS BIGINT) AS high_activity, CAST(count(*) FILTER (WHERE activity_rate < 50) AS BIGINT) AS low_activity,
  CAST(count(*) FILTER (WHERE zero_rate > 50) AS BIGINT) AS mostly_zero FROM act

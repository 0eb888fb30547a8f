WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.category FROM s LEFT JOIN product_master m ON s.product_code = m.product_code), r AS (SELECT ID, unique_code, date, CASE WHEN contains(unique_code, 'CAT') THEN 'category' ELSE 'product' END AS level,
  CASE WHEN strpos(unique_code, '-') > 0 THEN split_part(unique_code, '-', 1) ELSE unique_code END AS market,
  CASE WHEN strpos(unique_code, '-') > 0 THEN substr(unique_code, strpos(unique_code, '-') + 1) END AS item FROM forecast_template),
k AS (SELECT DISTINCT 'product' AS level, market, product_code AS item FROM s UNION SELECT DISTINCT 'category', market, category FROM e WHERE category IS NOT NULL),
t AS (SELECT r.*, k.level IS NOT NULL AS has FROM r LEFT JOIN k ON k.level = r.level AND k.market = r.market AND k.item = r.item)
SELECT level, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT unique_code) AS BIGINT) AS series, CAST(count(DISTINCT unique_code) FILTER (WHERE NOT has) AS BIGINT) AS series_without_history,
  CAST(count(*) FILTER (WHERE date > DATE '2025-10-01') AS BIGINT) AS rows_past_horizon, CAST(count(*) FILTER (WHERE date < DATE '2024-11-01') AS BIGINT) AS rows_before_horizon FROM t GROUP BY level

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), a AS (SELECT max(date) AS as_of FROM sales_feed), st AS (SELECT product_code, category, brand, factory, start_production_date, end_production_date, date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 AS product_age_years, end_production_date IS NULL AS is_active,
  CASE WHEN end_production_date IS NOT NULL THEN 'Discontinued' WHEN start_production_date IS NULL THEN 'Unknown'
       WHEN date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 <= 1 THEN 'New (0-1 yr)'
       WHEN date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 <= 3 THEN 'Growing (1-3 yrs)'
       WHEN date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 <= 7 THEN 'Mature (3-7 yrs)' ELSE 'Legacy (7+ yrs)' END AS lifecycle_stage FROM product_master),
j AS (SELECT s.*, st.lifecycle_stage FROM s JOIN st ON s.product_code = st.product_code),
g AS (SELECT lifecycle_stage, coalesce(sum(quantity), 0.0) AS total, avg(quantity) AS mean, count(quantity) AS records, count(DISTINCT product_code) AS skus FROM j GROUP BY 1)
SELECT lifecycle_stage, round_even(total * 100, 0) / 100 AS total, round_even(mean * 100, 0) / 100 AS mean, CAST(records AS BIGINT) AS records, CAST(skus AS BIGINT) AS skus,
  round_even(100.0 * total / sum(total) OVER () * 100, 0) / 100 AS percent, round_even(total / skus * 100, 0) / 100 AS qty_per_sku FROM g

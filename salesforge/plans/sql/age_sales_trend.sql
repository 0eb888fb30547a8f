WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code), a AS (SELECT max(date) AS as_of FROM sales_feed), st AS (SELECT product_code, category, brand, factory, start_production_date, end_production_date, date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 AS product_age_years, end_production_date IS NULL AS is_active,
  CASE WHEN end_production_date IS NOT NULL THEN 'Discontinued' WHEN start_production_date IS NULL THEN 'Unknown'
       WHEN date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 <= 1 THEN 'New (0-1 yr)'
       WHEN date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 <= 3 THEN 'Growing (1-3 yrs)'
       WHEN date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 <= 7 THEN 'Mature (3-7 yrs)' ELSE 'Legacy (7+ yrs)' END AS lifecycle_stage FROM product_master), sk AS (SELECT g.*, st.category, st.brand, st.product_age_years, CASE WHEN g.mean_qty <> 0 THEN g.std_qty / g.mean_qty END AS cv FROM
  (SELECT product_code, coalesce(sum(quantity), 0.0) AS total_qty, avg(quantity) AS mean_qty, stddev_samp(quantity) AS std_qty, min(quantity) AS min_qty, max(quantity) AS max_qty,
     CAST(count(DISTINCT market) AS BIGINT) AS n_markets, CAST(count(DISTINCT month) AS BIGINT) AS n_months FROM e GROUP BY product_code) g
  LEFT JOIN st ON g.product_code = st.product_code),
r AS (SELECT * FROM sk WHERE product_age_years IS NOT NULL AND total_qty IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) > 10 AND var_pop(product_age_years) > 0 THEN regr_slope(total_qty, product_age_years) END AS slope,
  CASE WHEN count(*) > 10 AND var_pop(product_age_years) > 0 THEN regr_intercept(total_qty, product_age_years) END AS intercept FROM r

WITH a AS (SELECT max(date) AS as_of FROM sales_feed), st AS (SELECT product_code, category, brand, factory, start_production_date, end_production_date, date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 AS product_age_years, end_production_date IS NULL AS is_active,
  CASE WHEN end_production_date IS NOT NULL THEN 'Discontinued' WHEN start_production_date IS NULL THEN 'Unknown'
       WHEN date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 <= 1 THEN 'New (0-1 yr)'
       WHEN date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 <= 3 THEN 'Growing (1-3 yrs)'
       WHEN date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 <= 7 THEN 'Mature (3-7 yrs)' ELSE 'Legacy (7+ yrs)' END AS lifecycle_stage FROM product_master)
SELECT lifecycle_stage, CAST(count(*) AS BIGINT) AS products, 100.0 * count(*) / (SELECT count(*) FROM st) AS percent FROM st GROUP BY 1

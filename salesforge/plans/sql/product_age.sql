WITH a AS (SELECT max(date) AS as_of FROM sales_feed)
SELECT product_code, start_production_date, end_production_date, CAST(date_diff('day', start_production_date, (SELECT as_of FROM a)) AS INTEGER) AS age_days,
  date_diff('day', start_production_date, (SELECT as_of FROM a)) / 30.44 AS age_months, date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 AS age_years,
  end_production_date IS NOT NULL AS is_discontinued, end_production_date IS NULL AS is_active FROM product_master

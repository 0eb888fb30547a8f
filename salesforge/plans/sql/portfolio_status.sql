WITH a AS (SELECT max(date) AS as_of FROM sales_feed), p AS (SELECT end_production_date IS NOT NULL AS disc, date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 AS age FROM product_master)
SELECT CAST(count(*) AS BIGINT) AS products, CAST(count(*) FILTER (WHERE NOT disc) AS BIGINT) AS active, CAST(count(*) FILTER (WHERE disc) AS BIGINT) AS discontinued,
  100.0 * count(*) FILTER (WHERE disc) / count(*) AS discontinuation_rate, quantile_cont(age, 0.5) AS median_age_years FROM p

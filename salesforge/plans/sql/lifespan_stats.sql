WITH l AS (SELECT category, date_diff('day', start_production_date, end_production_date) / 365.25 AS ly FROM product_master WHERE start_production_date IS NOT NULL AND end_production_date IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS products, avg(ly) AS mean, quantile_cont(ly, 0.5) AS median, min(ly) AS min, max(ly) AS max FROM l

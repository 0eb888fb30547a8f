WITH l AS (SELECT category, date_diff('day', start_production_date, end_production_date) / 365.25 AS ly FROM product_master WHERE start_production_date IS NOT NULL AND end_production_date IS NOT NULL), g AS (SELECT category, count(*) AS products, quantile_cont(ly, 0.5) AS median_lifespan_years FROM l WHERE category IS NOT NULL GROUP BY 1)
SELECT category, CAST(products AS BIGINT) AS products, median_lifespan_years, CAST(row_number() OVER (ORDER BY median_lifespan_years DESC, category) AS INTEGER) AS rank FROM g ORDER BY rank LIMIT 15

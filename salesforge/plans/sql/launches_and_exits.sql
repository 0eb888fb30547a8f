WITH y AS (SELECT year(start_production_date) AS year, 1 AS l, 0 AS e FROM product_master WHERE start_production_date IS NOT NULL
           UNION ALL SELECT year(end_production_date), 0, 1 FROM product_master WHERE end_production_date IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, CAST(sum(l) AS BIGINT) AS launches, CAST(sum(e) AS BIGINT) AS exits FROM y GROUP BY 1

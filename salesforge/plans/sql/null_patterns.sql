SELECT 'sales_feed' AS "table", concat_ws(',', CASE WHEN market IS NULL THEN 'market' END, CASE WHEN product_code IS NULL THEN 'product_code' END, CASE WHEN date IS NULL THEN 'date' END, CASE WHEN quantity IS NULL THEN 'quantity' END, CASE WHEN loaded_at IS NULL THEN 'loaded_at' END) AS pattern, CAST(count(*) AS BIGINT) AS rows FROM sales_feed GROUP BY 2
UNION ALL
SELECT 'product_master', concat_ws(',', CASE WHEN product_code IS NULL THEN 'product_code' END, CASE WHEN business_line_code IS NULL THEN 'business_line_code' END, CASE WHEN sector IS NULL THEN 'sector' END, CASE WHEN business_line IS NULL THEN 'business_line' END, CASE WHEN category IS NULL THEN 'category' END, CASE WHEN structure_code IS NULL THEN 'structure_code' END, CASE WHEN brand IS NULL THEN 'brand' END, CASE WHEN factory IS NULL THEN 'factory' END, CASE WHEN start_production_date IS NULL THEN 'start_production_date' END, CASE WHEN end_production_date IS NULL THEN 'end_production_date' END), CAST(count(*) AS BIGINT) FROM product_master GROUP BY 2

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code), mon AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS DATE) AS date),
ce AS (SELECT * FROM e WHERE category IS NOT NULL),
cser AS (SELECT market, category, count(DISTINCT product_code) AS cat_product_count, count(DISTINCT brand) AS cat_brand_diversity FROM ce GROUP BY ALL),
cagg AS (SELECT market, category, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM ce WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
cp AS (SELECT cser.market, cser.category, cser.market || '-' || cser.category AS unique_code, mon.date, coalesce(cagg.q, 0.0) AS quantity,
          CAST(cat_product_count AS BIGINT) AS cat_product_count, CAST(cat_brand_diversity AS BIGINT) AS cat_brand_diversity
      FROM cser CROSS JOIN mon LEFT JOIN cagg ON cagg.market = cser.market AND cagg.category = cser.category AND cagg.month = mon.date)
SELECT * FROM cp

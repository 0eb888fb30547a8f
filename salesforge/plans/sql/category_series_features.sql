WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code), mon AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS DATE) AS date),
ce AS (SELECT * FROM e WHERE category IS NOT NULL),
cser AS (SELECT market, category, count(DISTINCT product_code) AS cat_product_count, count(DISTINCT brand) AS cat_brand_diversity FROM ce GROUP BY ALL),
cagg AS (SELECT market, category, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM ce WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
cp AS (SELECT cser.market, cser.category, cser.market || '-' || cser.category AS unique_code, mon.date, coalesce(cagg.q, 0.0) AS quantity,
          CAST(cat_product_count AS BIGINT) AS cat_product_count, CAST(cat_brand_diversity AS BIGINT) AS cat_brand_diversity
      FROM cser CROSS JOIN mon LEFT JOIN cagg ON cagg.market = cser.market AND cagg.category = cser.category AND cagg.month = mon.date),
f AS (SELECT market, category, date, quantity, cat_product_count, cat_brand_diversity, coalesce(lag(quantity, 1) OVER w, 0.0) AS lag_1, coalesce(lag(quantity, 2) OVER w, 0.0) AS lag_2, coalesce(lag(quantity, 3) OVER w, 0.0) AS lag_3,
  coalesce(lag(quantity, 6) OVER w, 0.0) AS lag_6, coalesce(lag(quantity, 12) OVER w, 0.0) AS lag_12,
  coalesce(avg(quantity) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS roll_mean_3,
  coalesce(avg(quantity) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0.0) AS roll_mean_6,
  coalesce(avg(quantity) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), 0.0) AS roll_mean_12,
  CAST(CASE WHEN quantity = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_zero_sale,
  CAST(CASE WHEN count(quantity) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6 THEN sum(CASE WHEN quantity = 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) ELSE 0 END AS INTEGER) AS rolling_zero_count_6,
  CASE WHEN count(quantity) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) = 12 THEN 1 - avg(CASE WHEN quantity = 0 THEN 1.0 ELSE 0.0 END) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) ELSE 0.0 END AS sale_probability_12,
  CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos FROM cp WINDOW w AS (PARTITION BY market, category ORDER BY date))
SELECT *, lag_1 / (lag_3 + 1e-9) AS lag_ratio_1_3, roll_mean_3 / (roll_mean_12 + 1e-9) AS roll_ratio_3_12 FROM f

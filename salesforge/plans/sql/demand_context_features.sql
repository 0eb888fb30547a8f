WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), mon AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS DATE) AS date),
ser AS (SELECT DISTINCT market, product_code FROM s),
agg AS (SELECT market, product_code, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM s WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
p AS (SELECT ser.market, ser.product_code, ser.market || '-' || ser.product_code AS unique_code, mon.date, coalesce(agg.q, 0.0) AS quantity
      FROM ser CROSS JOIN mon LEFT JOIN agg ON agg.market = ser.market AND agg.product_code = ser.product_code AND agg.month = mon.date),
e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code), ce AS (SELECT * FROM e WHERE category IS NOT NULL),
cser AS (SELECT market, category, count(DISTINCT product_code) AS cat_product_count, count(DISTINCT brand) AS cat_brand_diversity FROM ce GROUP BY ALL),
cagg AS (SELECT market, category, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM ce WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
cp AS (SELECT cser.market, cser.category, cser.market || '-' || cser.category AS unique_code, mon.date, coalesce(cagg.q, 0.0) AS quantity,
          CAST(cat_product_count AS BIGINT) AS cat_product_count, CAST(cat_brand_diversity AS BIGINT) AS cat_brand_diversity
      FROM cser CROSS JOIN mon LEFT JOIN cagg ON cagg.market = cser.market AND cagg.category = cser.category AND cagg.month = mon.date),
c AS (SELECT product_code, min(category) AS category FROM product_master WHERE category IS NOT NULL GROUP BY 1),
mk AS (SELECT a.product_code, mon.date, count(DISTINCT a.market) AS n FROM p a JOIN mon ON a.date < mon.date AND a.date >= mon.date - INTERVAL 12 MONTH WHERE a.quantity > 0 GROUP BY 1, 2),
cf AS (SELECT a.market, a.category, a.date, max(b.quantity) FILTER (WHERE b.date = a.date - INTERVAL 1 MONTH) AS lag1, avg(b.quantity) FILTER (WHERE b.date >= a.date - INTERVAL 12 MONTH) AS mean12,
    avg(b.quantity) FILTER (WHERE month(b.date) = month(a.date)) / nullif(avg(b.quantity), 0) AS season
  FROM cp a JOIN cp b ON a.market = b.market AND a.category = b.category AND b.date < a.date GROUP BY 1, 2, 3),
f AS (SELECT *, coalesce(stddev_samp(quantity) OVER w3, 0) AS roll_std_3, coalesce(min(quantity) OVER w3, 0) AS roll_min_3, coalesce(max(quantity) OVER w3, 0) AS roll_max_3, coalesce(stddev_samp(quantity) OVER w6, 0) AS roll_std_6, coalesce(min(quantity) OVER w6, 0) AS roll_min_6, coalesce(max(quantity) OVER w6, 0) AS roll_max_6, coalesce(stddev_samp(quantity) OVER w12, 0) AS roll_std_12, coalesce(min(quantity) OVER w12, 0) AS roll_min_12, coalesce(max(quantity) OVER w12, 0) AS roll_max_12, 
    count(*) OVER w24 AS older, sum(quantity) OVER w12 AS recent, sum(quantity) OVER (PARTITION BY market, product_code ORDER BY date ROWS BETWEEN 24 PRECEDING AND 13 PRECEDING) AS old
  FROM p WINDOW w3 AS (PARTITION BY market, product_code ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), w6 AS (PARTITION BY market, product_code ORDER BY date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), w12 AS (PARTITION BY market, product_code ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), w24 AS (PARTITION BY market, product_code ORDER BY date ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT f.market, f.product_code, f.date, c.category, roll_std_3, roll_std_6, roll_std_12, roll_min_3, roll_min_6, roll_min_12, roll_max_3, roll_max_6, roll_max_12,
  CASE WHEN older = 24 AND old <> 0 THEN recent / old - 1 ELSE 0.0 END AS yoy_growth, CAST(coalesce(mk.n, 0) AS BIGINT) AS markets_12,
  coalesce(lag1, 0.0) AS category_lag_1, coalesce(mean12, 0.0) AS category_roll_mean_12, coalesce(season, 1.0) AS seasonal_index
FROM f LEFT JOIN c ON f.product_code = c.product_code LEFT JOIN mk ON f.product_code = mk.product_code AND f.date = mk.date
LEFT JOIN cf ON f.market = cf.market AND c.category = cf.category AND f.date = cf.date

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.category FROM s LEFT JOIN product_master m ON s.product_code = m.product_code), r AS (SELECT ID, unique_code, date, CASE WHEN contains(unique_code, 'CAT') THEN 'category' ELSE 'product' END AS level,
  CASE WHEN strpos(unique_code, '-') > 0 THEN split_part(unique_code, '-', 1) ELSE unique_code END AS market,
  CASE WHEN strpos(unique_code, '-') > 0 THEN substr(unique_code, strpos(unique_code, '-') + 1) END AS item FROM forecast_template),
h AS (SELECT 'product' AS level, market, product_code AS item, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM s WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL
      UNION ALL SELECT 'category', market, category, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) FROM e WHERE category IS NOT NULL AND month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
nv AS (SELECT r.ID, r.unique_code, r.date, coalesce(l.q, 0.0) AS last_value, coalesce(sn.q, 0.0) AS seasonal_naive FROM r
  LEFT JOIN h l ON l.level = r.level AND l.market = r.market AND l.item = r.item AND l.month = DATE '2024-10-01'
  LEFT JOIN h sn ON sn.level = r.level AND sn.market = r.market AND sn.item = r.item AND sn.month = CAST(r.date - INTERVAL 12 MONTH AS DATE)),
a AS (SELECT ID, unique_code, coalesce(quantity, 0.0) AS y FROM horizon_actuals),
pr AS (SELECT 'last_value' AS method, a.unique_code, a.y, coalesce(nv.last_value, 0.0) AS p FROM nv JOIN a ON nv.ID = a.ID
       UNION ALL SELECT 'seasonal_naive', a.unique_code, a.y, coalesce(nv.seasonal_naive, 0.0) FROM nv JOIN a ON nv.ID = a.ID),
g AS (SELECT method, unique_code, CASE WHEN count(*) FILTER (WHERE y <> 0) = 0 AND count(*) FILTER (WHERE p <> 0) = 0 THEN NULL WHEN count(*) FILTER (WHERE y <> 0) = 0 THEN 1.0
  ELSE (sum(abs(y - p)) + 0.2 * abs(sum(y) - sum(p))) / (sum(abs(y)) + 0.8 * sum(abs(p)) + 1e-9) END AS v FROM pr GROUP BY 1, 2)
SELECT method, coalesce(avg(v), 0.0) AS group_rwmape, 0.8775865632406377 / (coalesce(avg(v), 0.0) + 1e-9) AS score FROM g GROUP BY 1

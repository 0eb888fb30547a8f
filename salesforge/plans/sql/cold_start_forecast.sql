WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), mon AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS DATE) AS date),
ser AS (SELECT DISTINCT market, product_code FROM s),
agg AS (SELECT market, product_code, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM s WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
p AS (SELECT ser.market, ser.product_code, ser.market || '-' || ser.product_code AS unique_code, mon.date, coalesce(agg.q, 0.0) AS quantity
      FROM ser CROSS JOIN mon LEFT JOIN agg ON agg.market = ser.market AND agg.product_code = ser.product_code AND agg.month = mon.date),
r AS (SELECT ID, unique_code, date, CASE WHEN contains(unique_code, 'CAT') THEN 'category' ELSE 'product' END AS level,
  CASE WHEN strpos(unique_code, '-') > 0 THEN split_part(unique_code, '-', 1) ELSE unique_code END AS market,
  CASE WHEN strpos(unique_code, '-') > 0 THEN substr(unique_code, strpos(unique_code, '-') + 1) END AS item FROM forecast_template),
c AS (SELECT product_code, min(category) AS category FROM product_master WHERE category IS NOT NULL GROUP BY 1),
sold AS (SELECT market, product_code FROM p WHERE date >= DATE '2023-11-01' GROUP BY 1, 2 HAVING sum(quantity) > 0),
q AS (SELECT p.market, c.category, p.product_code, p.date, p.quantity FROM p JOIN sold USING (market, product_code) JOIN c USING (product_code)),
m AS (SELECT market, category, date, count(*) AS n, avg(quantity) AS q FROM q GROUP BY 1, 2, 3),
a AS (SELECT category, date, count(*) AS n, avg(quantity) AS q FROM q GROUP BY 1, 2),
mn AS (SELECT market, category, max(n) AS n FROM m GROUP BY 1, 2), an AS (SELECT category, max(n) AS n FROM a GROUP BY 1),
cold AS (SELECT r.*, c.category FROM r LEFT JOIN ser ON r.market = ser.market AND r.item = ser.product_code LEFT JOIN c ON r.item = c.product_code WHERE level = 'product' AND ser.market IS NULL)
SELECT cold.ID, cold.unique_code, cold.date, cold.category, CASE WHEN mn.n IS NOT NULL THEN 'market' WHEN an.n IS NOT NULL THEN 'category' ELSE 'none' END AS peer_scope,
  CAST(coalesce(mn.n, an.n, 0) AS BIGINT) AS peers, coalesce(CASE WHEN mn.n IS NOT NULL THEN m.q ELSE a.q END, 0.0) AS quantity
FROM cold LEFT JOIN mn ON cold.market = mn.market AND cold.category = mn.category LEFT JOIN an ON cold.category = an.category
LEFT JOIN m ON cold.market = m.market AND cold.category = m.category AND m.date = CAST(cold.date - INTERVAL 12 MONTH AS DATE)
LEFT JOIN a ON cold.category = a.category AND a.date = CAST(cold.date - INTERVAL 12 MONTH AS DATE)

WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), mon AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS DATE) AS date),
ser AS (SELECT DISTINCT market, product_code FROM s),
agg AS (SELECT market, product_code, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM s WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
p AS (SELECT ser.market, ser.product_code, ser.market || '-' || ser.product_code AS unique_code, mon.date, coalesce(agg.q, 0.0) AS quantity
      FROM ser CROSS JOIN mon LEFT JOIN agg ON agg.market = ser.market AND agg.product_code = ser.product_code AND agg.month = mon.date),
f AS (SELECT * FROM (VALUES (1, DATE '2024-07-01', DATE '2024-08-01'), (2, DATE '2024-08-01', DATE '2024-09-01'), (3, DATE '2024-09-01', DATE '2024-10-01')) v(fold, train_end, val_end))
SELECT CAST(fold AS INTEGER) AS fold, train_end, val_end, CAST((SELECT count(*) FROM p WHERE p.date <= f.train_end) AS BIGINT) AS train_rows,
  CAST((SELECT count(*) FROM p WHERE p.date > f.train_end AND p.date <= f.val_end) AS BIGINT) AS val_rows FROM f

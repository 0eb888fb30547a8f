WITH RECURSIVE s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
mon AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS DATE) AS date),
ser AS (SELECT DISTINCT market, product_code FROM s),
agg AS (SELECT market, product_code, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM s WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
p AS (SELECT ser.market, ser.product_code, mon.date, coalesce(agg.q, 0.0) AS quantity
      FROM ser CROSS JOIN mon LEFT JOIN agg ON agg.market = ser.market AND agg.product_code = ser.product_code AND agg.month = mon.date),
h AS (SELECT market, product_code, list(quantity ORDER BY date) AS hist FROM p WHERE date >= DATE '2023-11-01' GROUP BY 1, 2),
r(market, product_code, step, hist) AS (
  SELECT market, product_code, 0, hist FROM h
  UNION ALL
  SELECT market, product_code, step + 1,
         list_append(hist, greatest(round_even(0.5 * hist[-1] + 0.25 * ((hist[-1] + hist[-2] + hist[-3]) / 3.0) + 0.25 * hist[-12], 0), 0.0))
  FROM r WHERE step < 12)
SELECT market, product_code, market || '-' || product_code AS unique_code, CAST(DATE '2024-11-01' + INTERVAL (step - 1) MONTH AS DATE) AS date, hist[-1] AS quantity
FROM r WHERE step >= 1

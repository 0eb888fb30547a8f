WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), mon AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS DATE) AS date),
ser AS (SELECT DISTINCT market, product_code FROM s),
agg AS (SELECT market, product_code, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM s WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
p AS (SELECT ser.market, ser.product_code, ser.market || '-' || ser.product_code AS unique_code, mon.date, coalesce(agg.q, 0.0) AS quantity
      FROM ser CROSS JOIN mon LEFT JOIN agg ON agg.market = ser.market AND agg.product_code = ser.product_code AND agg.month = mon.date),
j AS (SELECT p.market, p.product_code, p.date, coalesce(m.brand, 'NA') AS brand, coalesce(m.factory, 'NA') AS factory, m.start_production_date FROM p LEFT JOIN product_master m ON p.product_code = m.product_code),
b AS (SELECT brand, CAST(row_number() OVER (ORDER BY brand COLLATE "C") - 1 AS INTEGER) AS brand_le FROM (SELECT DISTINCT brand FROM j)),
fa AS (SELECT factory, CAST(row_number() OVER (ORDER BY factory COLLATE "C") - 1 AS INTEGER) AS factory_le FROM (SELECT DISTINCT factory FROM j))
SELECT j.market, j.product_code, j.date, j.brand, j.factory, b.brand_le, fa.factory_le,
  CAST(coalesce(12 * (year(j.date) - year(j.start_production_date)) + month(j.date) - month(j.start_production_date), 0) AS INTEGER) AS start_prod_months
FROM j JOIN b USING (brand) JOIN fa USING (factory)

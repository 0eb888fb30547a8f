WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), mon AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS DATE) AS date),
ser AS (SELECT DISTINCT market, product_code FROM s),
agg AS (SELECT market, product_code, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM s WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
p AS (SELECT ser.market, ser.product_code, ser.market || '-' || ser.product_code AS unique_code, mon.date, coalesce(agg.q, 0.0) AS quantity
      FROM ser CROSS JOIN mon LEFT JOIN agg ON agg.market = ser.market AND agg.product_code = ser.product_code AND agg.month = mon.date),
e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code), act AS (SELECT product_code, coalesce(sum(quantity), 0.0) AS total, avg(quantity) AS mean, CAST(count(quantity) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE quantity = 0) AS BIGINT) AS zero_count,
  min(date) AS first_sale, max(date) AS last_sale, CAST(count(DISTINCT month) AS BIGINT) AS active_months, CAST(count(DISTINCT market) AS BIGINT) AS markets,
  round_even(100.0 * count(DISTINCT month) / nullif((SELECT date_diff('day', min(date), max(date)) FROM e) / 30.44, 0) * 100, 0) / 100 AS activity_rate,
  round_even(100.0 * count(*) FILTER (WHERE quantity = 0) / nullif(count(quantity), 0) * 100, 0) / 100 AS zero_rate FROM e GROUP BY product_code),
pat AS (SELECT product_code, activity_rate, zero_rate, CASE WHEN activity_rate >= 90 AND zero_rate < 10 THEN 'Smooth' WHEN activity_rate >= 70 AND zero_rate < 30 THEN 'Regular' WHEN activity_rate >= 40 THEN 'Intermittent' ELSE 'Sporadic' END AS demand_pattern FROM act),
d AS (SELECT market, product_code, quantity AS q, CAST(date_diff('month', DATE '2021-12-01', date) AS INT) AS pos FROM p WHERE quantity > 0),
k AS (SELECT *, row_number() OVER w AS k, pos - coalesce(lag(pos) OVER w, 0) AS gap, count(*) OVER (PARTITION BY market, product_code) AS n FROM d WINDOW w AS (PARTITION BY market, product_code ORDER BY pos)),
m AS (SELECT market, product_code, count(*) AS n, sum(q * f) AS size, sum(gap * f) AS gap FROM (SELECT *, CASE WHEN k = 1 THEN 1 ELSE 0.1 END * pow(0.9, n - k) AS f FROM k) GROUP BY 1, 2)
SELECT ser.market, ser.product_code, ser.market || '-' || ser.product_code AS unique_code, demand_pattern, CAST(coalesce(n, 0) AS BIGINT) AS demand_months,
  m.size AS mean_size, m.gap AS mean_interval, coalesce(m.size / m.gap, 0.0) AS forecast
FROM ser JOIN pat USING (product_code) LEFT JOIN m ON ser.market = m.market AND ser.product_code = m.product_code WHERE demand_pattern IN ('Sporadic', 'Intermittent')

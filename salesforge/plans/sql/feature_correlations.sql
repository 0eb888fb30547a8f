WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), mon AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH)) AS DATE) AS date),
ser AS (SELECT DISTINCT market, product_code FROM s),
agg AS (SELECT market, product_code, month, sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END) AS q FROM s WHERE month BETWEEN DATE '2022-01-01' AND DATE '2024-10-01' GROUP BY ALL),
p AS (SELECT ser.market, ser.product_code, ser.market || '-' || ser.product_code AS unique_code, mon.date, coalesce(agg.q, 0.0) AS quantity
      FROM ser CROSS JOIN mon LEFT JOIN agg ON agg.market = ser.market AND agg.product_code = ser.product_code AND agg.month = mon.date),
f0 AS (SELECT market, product_code, date, quantity, coalesce(lag(quantity, 1) OVER w, 0.0) AS lag_1, coalesce(lag(quantity, 2) OVER w, 0.0) AS lag_2, coalesce(lag(quantity, 3) OVER w, 0.0) AS lag_3,
  coalesce(lag(quantity, 6) OVER w, 0.0) AS lag_6, coalesce(lag(quantity, 12) OVER w, 0.0) AS lag_12,
  coalesce(avg(quantity) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS roll_mean_3,
  coalesce(avg(quantity) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0.0) AS roll_mean_6,
  coalesce(avg(quantity) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), 0.0) AS roll_mean_12,
  CAST(CASE WHEN quantity = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_zero_sale,
  CAST(CASE WHEN count(quantity) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6 THEN sum(CASE WHEN quantity = 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) ELSE 0 END AS INTEGER) AS rolling_zero_count_6,
  CASE WHEN count(quantity) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) = 12 THEN 1 - avg(CASE WHEN quantity = 0 THEN 1.0 ELSE 0.0 END) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) ELSE 0.0 END AS sale_probability_12,
  CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos FROM p WINDOW w AS (PARTITION BY market, product_code ORDER BY date)),
f AS (SELECT *, lag_1 / (lag_3 + 1e-9) AS lag_ratio_1_3, roll_mean_3 / (roll_mean_12 + 1e-9) AS roll_ratio_3_12 FROM f0)
SELECT * FROM (
SELECT 'quantity' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'quantity' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN quantity END) > 0 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN quantity END, CASE WHEN quantity IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN quantity END) * stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_1' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE lag_1 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_1 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_1 END) > 0 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_1 END, CASE WHEN lag_1 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_1 END) * stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_2' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE lag_2 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_2 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_2 END) > 0 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_2 END, CASE WHEN lag_2 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_2 END) * stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_3' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE lag_3 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_3 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_3 END) > 0 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_3 END, CASE WHEN lag_3 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_3 END) * stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_6' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE lag_6 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_6 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_6 END) > 0 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_6 END, CASE WHEN lag_6 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_6 END) * stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_12' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE lag_12 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_12 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_12 END) > 0 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_12 END, CASE WHEN lag_12 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_12 END) * stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_3' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_3 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_3 END) > 0 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_3 END, CASE WHEN roll_mean_3 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_3 END) * stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_6' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_6 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_6 END) > 0 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_6 END, CASE WHEN roll_mean_6 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_6 END) * stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_mean_12' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_mean_12 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_12 END) > 0 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_12 END, CASE WHEN roll_mean_12 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_12 END) * stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'rolling_zero_count_6' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE rolling_zero_count_6 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN rolling_zero_count_6 END) > 0 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN rolling_zero_count_6 END, CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN rolling_zero_count_6 END) * stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'lag_ratio_1_3' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE lag_ratio_1_3 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_ratio_1_3 END) > 0 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_ratio_1_3 END, CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_ratio_1_3 END) * stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'quantity' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND quantity IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN quantity END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN quantity IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN quantity END) / (stddev_samp(CASE WHEN quantity IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN quantity END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'lag_1' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_1 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_1 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_1 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_1 END) / (stddev_samp(CASE WHEN lag_1 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_1 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'lag_2' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_2 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_2 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_2 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_2 END) / (stddev_samp(CASE WHEN lag_2 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_2 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'lag_3' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_3 END) / (stddev_samp(CASE WHEN lag_3 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'lag_6' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_6 END) / (stddev_samp(CASE WHEN lag_6 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'lag_12' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_12 END) / (stddev_samp(CASE WHEN lag_12 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'roll_mean_3' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND roll_mean_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND roll_mean_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_3 END) / (stddev_samp(CASE WHEN roll_mean_3 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'roll_mean_6' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND roll_mean_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND roll_mean_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_6 END) / (stddev_samp(CASE WHEN roll_mean_6 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'roll_mean_12' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND roll_mean_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND roll_mean_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_12 END) / (stddev_samp(CASE WHEN roll_mean_12 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_mean_12 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'rolling_zero_count_6' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND rolling_zero_count_6 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN rolling_zero_count_6 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN rolling_zero_count_6 END) / (stddev_samp(CASE WHEN rolling_zero_count_6 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN rolling_zero_count_6 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'lag_ratio_1_3' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND lag_ratio_1_3 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_ratio_1_3 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_ratio_1_3 END) / (stddev_samp(CASE WHEN lag_ratio_1_3 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN lag_ratio_1_3 END)))) END AS r FROM f
UNION ALL
SELECT 'roll_ratio_3_12' AS x, 'roll_ratio_3_12' AS y, CAST(count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE roll_ratio_3_12 IS NOT NULL AND roll_ratio_3_12 IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_ratio_3_12 END) > 0 AND stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_ratio_3_12 END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_ratio_3_12 END, CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_ratio_3_12 END) / (stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_ratio_3_12 END) * stddev_samp(CASE WHEN roll_ratio_3_12 IS NOT NULL THEN roll_ratio_3_12 END)))) END AS r FROM f
)

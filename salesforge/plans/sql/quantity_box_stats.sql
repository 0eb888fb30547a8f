WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
q AS (SELECT market, count(quantity) AS n, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.5) AS median, quantile_cont(quantity, 0.75) AS q3 FROM s GROUP BY GROUPING SETS ((market), ())),
j AS (SELECT q.*, q3 - q1 AS iqr FROM q)
SELECT j.market, CAST(j.n AS BIGINT) AS n, j.q1, j.median, j.q3, j.iqr,
  (SELECT min(quantity) FROM s WHERE (j.market IS NULL OR s.market = j.market) AND quantity >= j.q1 - 1.5 * j.iqr) AS lower_whisker,
  (SELECT max(quantity) FROM s WHERE (j.market IS NULL OR s.market = j.market) AND quantity <= j.q3 + 1.5 * j.iqr) AS upper_whisker,
  CAST((SELECT count(*) FROM s WHERE (j.market IS NULL OR s.market = j.market) AND (quantity < (SELECT min(quantity) FROM s s2 WHERE (j.market IS NULL OR s2.market = j.market) AND quantity >= j.q1 - 1.5 * j.iqr) OR quantity > (SELECT max(quantity) FROM s s2 WHERE (j.market IS NULL OR s2.market = j.market) AND quantity <= j.q3 + 1.5 * j.iqr))) AS BIGINT) AS outliers
FROM j

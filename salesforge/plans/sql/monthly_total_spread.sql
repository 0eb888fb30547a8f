WITH s AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
g AS (SELECT month, coalesce(sum(CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END), 0.0) AS total FROM s GROUP BY month),
t AS (SELECT CAST(month(month) AS INTEGER) AS month_of_year, total FROM g),
q AS (SELECT month_of_year, count(*) AS months, min(total) AS min,
             quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
             quantile_cont(total, 0.75) AS q3, max(total) AS max
      FROM t GROUP BY month_of_year)
SELECT q.month_of_year, q.months, q.min, q.q1, q.median, q.q3, q.max,
       min(CASE WHEN t.total >= q.q1 - 1.5 * (q.q3 - q.q1) THEN t.total END) AS lower_whisker,
       max(CASE WHEN t.total <= q.q3 + 1.5 * (q.q3 - q.q1) THEN t.total END) AS upper_whisker
FROM q JOIN t USING (month_of_year)
GROUP BY q.month_of_year, q.months, q.min, q.q1, q.median, q.q3, q.max

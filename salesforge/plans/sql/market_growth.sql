WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL),
y AS (SELECT DISTINCT year(month) AS year FROM s),
lim AS (SELECT max(year) AS latest, (SELECT max(year) FROM y WHERE year < (SELECT max(year) FROM y)) AS prev FROM y),
g AS (SELECT market, year(month) AS year, coalesce(sum(quantity), 0.0) AS total FROM s GROUP BY 1, 2),
p AS (SELECT market,
         arg_max(total, year) FILTER (WHERE year <= (SELECT latest FROM lim)) AS latest_total,
         arg_max(total, year) FILTER (WHERE year <= (SELECT prev FROM lim)) AS prev_total
      FROM g GROUP BY market),
q AS (SELECT market, latest_total, CASE WHEN prev_total <> 0 THEN 100.0 * (latest_total - prev_total) / prev_total END AS growth FROM p WHERE (SELECT prev FROM lim) IS NOT NULL)
SELECT market, latest_total, growth, CAST(row_number() OVER (ORDER BY growth DESC NULLS LAST, market) AS INTEGER) AS rank FROM q ORDER BY rank LIMIT 20

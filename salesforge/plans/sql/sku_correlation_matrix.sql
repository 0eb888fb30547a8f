WITH s AS (SELECT market, product_code, date, CAST(date_trunc('month', date) AS DATE) AS month, quantity FROM sales_feed WHERE market IS NOT NULL AND product_code IS NOT NULL), e AS (SELECT s.*, m.business_line_code, m.sector, m.business_line, m.category, coalesce(m.category, 'nan') || '_' || coalesce(m.structure_code, 'nan') AS structure, m.brand, m.factory FROM s LEFT JOIN product_master m ON s.product_code = m.product_code), a AS (SELECT max(date) AS as_of FROM sales_feed), st AS (SELECT product_code, category, brand, date_diff('day', start_production_date, (SELECT as_of FROM a)) / 365.25 AS product_age_years FROM product_master), sk AS (SELECT g.*, st.category, st.brand, st.product_age_years, CASE WHEN g.mean_qty <> 0 THEN g.std_qty / g.mean_qty END AS cv FROM
  (SELECT product_code, coalesce(sum(quantity), 0.0) AS total_qty, avg(quantity) AS mean_qty, stddev_samp(quantity) AS std_qty,
     count(DISTINCT market) AS n_markets, count(DISTINCT month) AS n_months FROM e GROUP BY product_code) g LEFT JOIN st ON g.product_code = st.product_code)
SELECT * FROM (
SELECT 'total_qty' AS x, 'total_qty' AS y, CAST(count(*) FILTER (WHERE total_qty IS NOT NULL AND total_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE total_qty IS NOT NULL AND total_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN total_qty END) > 0 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN total_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN total_qty IS NOT NULL THEN total_qty END, CASE WHEN total_qty IS NOT NULL THEN total_qty END) / (stddev_samp(CASE WHEN total_qty IS NOT NULL THEN total_qty END) * stddev_samp(CASE WHEN total_qty IS NOT NULL THEN total_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'total_qty' AS x, 'mean_qty' AS y, CAST(count(*) FILTER (WHERE total_qty IS NOT NULL AND mean_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE total_qty IS NOT NULL AND mean_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN total_qty END) > 0 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN mean_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN mean_qty IS NOT NULL THEN total_qty END, CASE WHEN total_qty IS NOT NULL THEN mean_qty END) / (stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN total_qty END) * stddev_samp(CASE WHEN total_qty IS NOT NULL THEN mean_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'total_qty' AS x, 'std_qty' AS y, CAST(count(*) FILTER (WHERE total_qty IS NOT NULL AND std_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE total_qty IS NOT NULL AND std_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN total_qty END) > 0 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN std_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN std_qty IS NOT NULL THEN total_qty END, CASE WHEN total_qty IS NOT NULL THEN std_qty END) / (stddev_samp(CASE WHEN std_qty IS NOT NULL THEN total_qty END) * stddev_samp(CASE WHEN total_qty IS NOT NULL THEN std_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'total_qty' AS x, 'n_markets' AS y, CAST(count(*) FILTER (WHERE total_qty IS NOT NULL AND n_markets IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE total_qty IS NOT NULL AND n_markets IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN total_qty END) > 0 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN n_markets END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_markets IS NOT NULL THEN total_qty END, CASE WHEN total_qty IS NOT NULL THEN n_markets END) / (stddev_samp(CASE WHEN n_markets IS NOT NULL THEN total_qty END) * stddev_samp(CASE WHEN total_qty IS NOT NULL THEN n_markets END)))) END AS r FROM sk
UNION ALL
SELECT 'total_qty' AS x, 'n_months' AS y, CAST(count(*) FILTER (WHERE total_qty IS NOT NULL AND n_months IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE total_qty IS NOT NULL AND n_months IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN total_qty END) > 0 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN n_months END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_months IS NOT NULL THEN total_qty END, CASE WHEN total_qty IS NOT NULL THEN n_months END) / (stddev_samp(CASE WHEN n_months IS NOT NULL THEN total_qty END) * stddev_samp(CASE WHEN total_qty IS NOT NULL THEN n_months END)))) END AS r FROM sk
UNION ALL
SELECT 'total_qty' AS x, 'product_age_years' AS y, CAST(count(*) FILTER (WHERE total_qty IS NOT NULL AND product_age_years IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE total_qty IS NOT NULL AND product_age_years IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN total_qty END) > 0 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN product_age_years END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN product_age_years IS NOT NULL THEN total_qty END, CASE WHEN total_qty IS NOT NULL THEN product_age_years END) / (stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN total_qty END) * stddev_samp(CASE WHEN total_qty IS NOT NULL THEN product_age_years END)))) END AS r FROM sk
UNION ALL
SELECT 'total_qty' AS x, 'cv' AS y, CAST(count(*) FILTER (WHERE total_qty IS NOT NULL AND cv IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE total_qty IS NOT NULL AND cv IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN total_qty END) > 0 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN cv END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN cv IS NOT NULL THEN total_qty END, CASE WHEN total_qty IS NOT NULL THEN cv END) / (stddev_samp(CASE WHEN cv IS NOT NULL THEN total_qty END) * stddev_samp(CASE WHEN total_qty IS NOT NULL THEN cv END)))) END AS r FROM sk
UNION ALL
SELECT 'mean_qty' AS x, 'total_qty' AS y, CAST(count(*) FILTER (WHERE mean_qty IS NOT NULL AND total_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE mean_qty IS NOT NULL AND total_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN mean_qty END) > 0 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN total_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN total_qty IS NOT NULL THEN mean_qty END, CASE WHEN mean_qty IS NOT NULL THEN total_qty END) / (stddev_samp(CASE WHEN total_qty IS NOT NULL THEN mean_qty END) * stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN total_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'mean_qty' AS x, 'mean_qty' AS y, CAST(count(*) FILTER (WHERE mean_qty IS NOT NULL AND mean_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE mean_qty IS NOT NULL AND mean_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN mean_qty END) > 0 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN mean_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN mean_qty IS NOT NULL THEN mean_qty END, CASE WHEN mean_qty IS NOT NULL THEN mean_qty END) / (stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN mean_qty END) * stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN mean_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'mean_qty' AS x, 'std_qty' AS y, CAST(count(*) FILTER (WHERE mean_qty IS NOT NULL AND std_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE mean_qty IS NOT NULL AND std_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN mean_qty END) > 0 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN std_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN std_qty IS NOT NULL THEN mean_qty END, CASE WHEN mean_qty IS NOT NULL THEN std_qty END) / (stddev_samp(CASE WHEN std_qty IS NOT NULL THEN mean_qty END) * stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN std_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'mean_qty' AS x, 'n_markets' AS y, CAST(count(*) FILTER (WHERE mean_qty IS NOT NULL AND n_markets IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE mean_qty IS NOT NULL AND n_markets IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN mean_qty END) > 0 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN n_markets END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_markets IS NOT NULL THEN mean_qty END, CASE WHEN mean_qty IS NOT NULL THEN n_markets END) / (stddev_samp(CASE WHEN n_markets IS NOT NULL THEN mean_qty END) * stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN n_markets END)))) END AS r FROM sk
UNION ALL
SELECT 'mean_qty' AS x, 'n_months' AS y, CAST(count(*) FILTER (WHERE mean_qty IS NOT NULL AND n_months IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE mean_qty IS NOT NULL AND n_months IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN mean_qty END) > 0 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN n_months END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_months IS NOT NULL THEN mean_qty END, CASE WHEN mean_qty IS NOT NULL THEN n_months END) / (stddev_samp(CASE WHEN n_months IS NOT NULL THEN mean_qty END) * stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN n_months END)))) END AS r FROM sk
UNION ALL
SELECT 'mean_qty' AS x, 'product_age_years' AS y, CAST(count(*) FILTER (WHERE mean_qty IS NOT NULL AND product_age_years IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE mean_qty IS NOT NULL AND product_age_years IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN mean_qty END) > 0 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN product_age_years END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN product_age_years IS NOT NULL THEN mean_qty END, CASE WHEN mean_qty IS NOT NULL THEN product_age_years END) / (stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN mean_qty END) * stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN product_age_years END)))) END AS r FROM sk
UNION ALL
SELECT 'mean_qty' AS x, 'cv' AS y, CAST(count(*) FILTER (WHERE mean_qty IS NOT NULL AND cv IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE mean_qty IS NOT NULL AND cv IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN mean_qty END) > 0 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN cv END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN cv IS NOT NULL THEN mean_qty END, CASE WHEN mean_qty IS NOT NULL THEN cv END) / (stddev_samp(CASE WHEN cv IS NOT NULL THEN mean_qty END) * stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN cv END)))) END AS r FROM sk
UNION ALL
SELECT 'std_qty' AS x, 'total_qty' AS y, CAST(count(*) FILTER (WHERE std_qty IS NOT NULL AND total_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE std_qty IS NOT NULL AND total_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN std_qty END) > 0 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN total_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN total_qty IS NOT NULL THEN std_qty END, CASE WHEN std_qty IS NOT NULL THEN total_qty END) / (stddev_samp(CASE WHEN total_qty IS NOT NULL THEN std_qty END) * stddev_samp(CASE WHEN std_qty IS NOT NULL THEN total_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'std_qty' AS x, 'mean_qty' AS y, CAST(count(*) FILTER (WHERE std_qty IS NOT NULL AND mean_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE std_qty IS NOT NULL AND mean_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN std_qty END) > 0 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN mean_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN mean_qty IS NOT NULL THEN std_qty END, CASE WHEN std_qty IS NOT NULL THEN mean_qty END) / (stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN std_qty END) * stddev_samp(CASE WHEN std_qty IS NOT NULL THEN mean_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'std_qty' AS x, 'std_qty' AS y, CAST(count(*) FILTER (WHERE std_qty IS NOT NULL AND std_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE std_qty IS NOT NULL AND std_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN std_qty END) > 0 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN std_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN std_qty IS NOT NULL THEN std_qty END, CASE WHEN std_qty IS NOT NULL THEN std_qty END) / (stddev_samp(CASE WHEN std_qty IS NOT NULL THEN std_qty END) * stddev_samp(CASE WHEN std_qty IS NOT NULL THEN std_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'std_qty' AS x, 'n_markets' AS y, CAST(count(*) FILTER (WHERE std_qty IS NOT NULL AND n_markets IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE std_qty IS NOT NULL AND n_markets IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN std_qty END) > 0 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN n_markets END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_markets IS NOT NULL THEN std_qty END, CASE WHEN std_qty IS NOT NULL THEN n_markets END) / (stddev_samp(CASE WHEN n_markets IS NOT NULL THEN std_qty END) * stddev_samp(CASE WHEN std_qty IS NOT NULL THEN n_markets END)))) END AS r FROM sk
UNION ALL
SELECT 'std_qty' AS x, 'n_months' AS y, CAST(count(*) FILTER (WHERE std_qty IS NOT NULL AND n_months IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE std_qty IS NOT NULL AND n_months IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN std_qty END) > 0 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN n_months END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_months IS NOT NULL THEN std_qty END, CASE WHEN std_qty IS NOT NULL THEN n_months END) / (stddev_samp(CASE WHEN n_months IS NOT NULL THEN std_qty END) * stddev_samp(CASE WHEN std_qty IS NOT NULL THEN n_months END)))) END AS r FROM sk
UNION ALL
SELECT 'std_qty' AS x, 'product_age_years' AS y, CAST(count(*) FILTER (WHERE std_qty IS NOT NULL AND product_age_years IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE std_qty IS NOT NULL AND product_age_years IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN std_qty END) > 0 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN product_age_years END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN product_age_years IS NOT NULL THEN std_qty END, CASE WHEN std_qty IS NOT NULL THEN product_age_years END) / (stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN std_qty END) * stddev_samp(CASE WHEN std_qty IS NOT NULL THEN product_age_years END)))) END AS r FROM sk
UNION ALL
SELECT 'std_qty' AS x, 'cv' AS y, CAST(count(*) FILTER (WHERE std_qty IS NOT NULL AND cv IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE std_qty IS NOT NULL AND cv IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN std_qty END) > 0 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN cv END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN cv IS NOT NULL THEN std_qty END, CASE WHEN std_qty IS NOT NULL THEN cv END) / (stddev_samp(CASE WHEN cv IS NOT NULL THEN std_qty END) * stddev_samp(CASE WHEN std_qty IS NOT NULL THEN cv END)))) END AS r FROM sk
UNION ALL
SELECT 'n_markets' AS x, 'total_qty' AS y, CAST(count(*) FILTER (WHERE n_markets IS NOT NULL AND total_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_markets IS NOT NULL AND total_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN n_markets END) > 0 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN total_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN total_qty IS NOT NULL THEN n_markets END, CASE WHEN n_markets IS NOT NULL THEN total_qty END) / (stddev_samp(CASE WHEN total_qty IS NOT NULL THEN n_markets END) * stddev_samp(CASE WHEN n_markets IS NOT NULL THEN total_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'n_markets' AS x, 'mean_qty' AS y, CAST(count(*) FILTER (WHERE n_markets IS NOT NULL AND mean_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_markets IS NOT NULL AND mean_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN n_markets END) > 0 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN mean_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN mean_qty IS NOT NULL THEN n_markets END, CASE WHEN n_markets IS NOT NULL THEN mean_qty END) / (stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN n_markets END) * stddev_samp(CASE WHEN n_markets IS NOT NULL THEN mean_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'n_markets' AS x, 'std_qty' AS y, CAST(count(*) FILTER (WHERE n_markets IS NOT NULL AND std_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_markets IS NOT NULL AND std_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN n_markets END) > 0 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN std_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN std_qty IS NOT NULL THEN n_markets END, CASE WHEN n_markets IS NOT NULL THEN std_qty END) / (stddev_samp(CASE WHEN std_qty IS NOT NULL THEN n_markets END) * stddev_samp(CASE WHEN n_markets IS NOT NULL THEN std_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'n_markets' AS x, 'n_markets' AS y, CAST(count(*) FILTER (WHERE n_markets IS NOT NULL AND n_markets IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_markets IS NOT NULL AND n_markets IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN n_markets END) > 0 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN n_markets END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_markets IS NOT NULL THEN n_markets END, CASE WHEN n_markets IS NOT NULL THEN n_markets END) / (stddev_samp(CASE WHEN n_markets IS NOT NULL THEN n_markets END) * stddev_samp(CASE WHEN n_markets IS NOT NULL THEN n_markets END)))) END AS r FROM sk
UNION ALL
SELECT 'n_markets' AS x, 'n_months' AS y, CAST(count(*) FILTER (WHERE n_markets IS NOT NULL AND n_months IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_markets IS NOT NULL AND n_months IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN n_markets END) > 0 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN n_months END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_months IS NOT NULL THEN n_markets END, CASE WHEN n_markets IS NOT NULL THEN n_months END) / (stddev_samp(CASE WHEN n_months IS NOT NULL THEN n_markets END) * stddev_samp(CASE WHEN n_markets IS NOT NULL THEN n_months END)))) END AS r FROM sk
UNION ALL
SELECT 'n_markets' AS x, 'product_age_years' AS y, CAST(count(*) FILTER (WHERE n_markets IS NOT NULL AND product_age_years IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_markets IS NOT NULL AND product_age_years IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN n_markets END) > 0 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN product_age_years END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN product_age_years IS NOT NULL THEN n_markets END, CASE WHEN n_markets IS NOT NULL THEN product_age_years END) / (stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN n_markets END) * stddev_samp(CASE WHEN n_markets IS NOT NULL THEN product_age_years END)))) END AS r FROM sk
UNION ALL
SELECT 'n_markets' AS x, 'cv' AS y, CAST(count(*) FILTER (WHERE n_markets IS NOT NULL AND cv IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_markets IS NOT NULL AND cv IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN n_markets END) > 0 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN cv END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN cv IS NOT NULL THEN n_markets END, CASE WHEN n_markets IS NOT NULL THEN cv END) / (stddev_samp(CASE WHEN cv IS NOT NULL THEN n_markets END) * stddev_samp(CASE WHEN n_markets IS NOT NULL THEN cv END)))) END AS r FROM sk
UNION ALL
SELECT 'n_months' AS x, 'total_qty' AS y, CAST(count(*) FILTER (WHERE n_months IS NOT NULL AND total_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_months IS NOT NULL AND total_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN n_months END) > 0 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN total_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN total_qty IS NOT NULL THEN n_months END, CASE WHEN n_months IS NOT NULL THEN total_qty END) / (stddev_samp(CASE WHEN total_qty IS NOT NULL THEN n_months END) * stddev_samp(CASE WHEN n_months IS NOT NULL THEN total_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'n_months' AS x, 'mean_qty' AS y, CAST(count(*) FILTER (WHERE n_months IS NOT NULL AND mean_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_months IS NOT NULL AND mean_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN n_months END) > 0 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN mean_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN mean_qty IS NOT NULL THEN n_months END, CASE WHEN n_months IS NOT NULL THEN mean_qty END) / (stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN n_months END) * stddev_samp(CASE WHEN n_months IS NOT NULL THEN mean_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'n_months' AS x, 'std_qty' AS y, CAST(count(*) FILTER (WHERE n_months IS NOT NULL AND std_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_months IS NOT NULL AND std_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN n_months END) > 0 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN std_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN std_qty IS NOT NULL THEN n_months END, CASE WHEN n_months IS NOT NULL THEN std_qty END) / (stddev_samp(CASE WHEN std_qty IS NOT NULL THEN n_months END) * stddev_samp(CASE WHEN n_months IS NOT NULL THEN std_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'n_months' AS x, 'n_markets' AS y, CAST(count(*) FILTER (WHERE n_months IS NOT NULL AND n_markets IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_months IS NOT NULL AND n_markets IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN n_months END) > 0 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN n_markets END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_markets IS NOT NULL THEN n_months END, CASE WHEN n_months IS NOT NULL THEN n_markets END) / (stddev_samp(CASE WHEN n_markets IS NOT NULL THEN n_months END) * stddev_samp(CASE WHEN n_months IS NOT NULL THEN n_markets END)))) END AS r FROM sk
UNION ALL
SELECT 'n_months' AS x, 'n_months' AS y, CAST(count(*) FILTER (WHERE n_months IS NOT NULL AND n_months IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_months IS NOT NULL AND n_months IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN n_months END) > 0 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN n_months END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_months IS NOT NULL THEN n_months END, CASE WHEN n_months IS NOT NULL THEN n_months END) / (stddev_samp(CASE WHEN n_months IS NOT NULL THEN n_months END) * stddev_samp(CASE WHEN n_months IS NOT NULL THEN n_months END)))) END AS r FROM sk
UNION ALL
SELECT 'n_months' AS x, 'product_age_years' AS y, CAST(count(*) FILTER (WHERE n_months IS NOT NULL AND product_age_years IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_months IS NOT NULL AND product_age_years IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN n_months END) > 0 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN product_age_years END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN product_age_years IS NOT NULL THEN n_months END, CASE WHEN n_months IS NOT NULL THEN product_age_years END) / (stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN n_months END) * stddev_samp(CASE WHEN n_months IS NOT NULL THEN product_age_years END)))) END AS r FROM sk
UNION ALL
SELECT 'n_months' AS x, 'cv' AS y, CAST(count(*) FILTER (WHERE n_months IS NOT NULL AND cv IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE n_months IS NOT NULL AND cv IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN n_months END) > 0 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN cv END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN cv IS NOT NULL THEN n_months END, CASE WHEN n_months IS NOT NULL THEN cv END) / (stddev_samp(CASE WHEN cv IS NOT NULL THEN n_months END) * stddev_samp(CASE WHEN n_months IS NOT NULL THEN cv END)))) END AS r FROM sk
UNION ALL
SELECT 'product_age_years' AS x, 'total_qty' AS y, CAST(count(*) FILTER (WHERE product_age_years IS NOT NULL AND total_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE product_age_years IS NOT NULL AND total_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN product_age_years END) > 0 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN total_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN total_qty IS NOT NULL THEN product_age_years END, CASE WHEN product_age_years IS NOT NULL THEN total_qty END) / (stddev_samp(CASE WHEN total_qty IS NOT NULL THEN product_age_years END) * stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN total_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'product_age_years' AS x, 'mean_qty' AS y, CAST(count(*) FILTER (WHERE product_age_years IS NOT NULL AND mean_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE product_age_years IS NOT NULL AND mean_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN product_age_years END) > 0 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN mean_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN mean_qty IS NOT NULL THEN product_age_years END, CASE WHEN product_age_years IS NOT NULL THEN mean_qty END) / (stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN product_age_years END) * stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN mean_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'product_age_years' AS x, 'std_qty' AS y, CAST(count(*) FILTER (WHERE product_age_years IS NOT NULL AND std_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE product_age_years IS NOT NULL AND std_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN product_age_years END) > 0 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN std_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN std_qty IS NOT NULL THEN product_age_years END, CASE WHEN product_age_years IS NOT NULL THEN std_qty END) / (stddev_samp(CASE WHEN std_qty IS NOT NULL THEN product_age_years END) * stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN std_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'product_age_years' AS x, 'n_markets' AS y, CAST(count(*) FILTER (WHERE product_age_years IS NOT NULL AND n_markets IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE product_age_years IS NOT NULL AND n_markets IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN product_age_years END) > 0 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN n_markets END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_markets IS NOT NULL THEN product_age_years END, CASE WHEN product_age_years IS NOT NULL THEN n_markets END) / (stddev_samp(CASE WHEN n_markets IS NOT NULL THEN product_age_years END) * stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN n_markets END)))) END AS r FROM sk
UNION ALL
SELECT 'product_age_years' AS x, 'n_months' AS y, CAST(count(*) FILTER (WHERE product_age_years IS NOT NULL AND n_months IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE product_age_years IS NOT NULL AND n_months IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN product_age_years END) > 0 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN n_months END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_months IS NOT NULL THEN product_age_years END, CASE WHEN product_age_years IS NOT NULL THEN n_months END) / (stddev_samp(CASE WHEN n_months IS NOT NULL THEN product_age_years END) * stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN n_months END)))) END AS r FROM sk
UNION ALL
SELECT 'product_age_years' AS x, 'product_age_years' AS y, CAST(count(*) FILTER (WHERE product_age_years IS NOT NULL AND product_age_years IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE product_age_years IS NOT NULL AND product_age_years IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN product_age_years END) > 0 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN product_age_years END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN product_age_years IS NOT NULL THEN product_age_years END, CASE WHEN product_age_years IS NOT NULL THEN product_age_years END) / (stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN product_age_years END) * stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN product_age_years END)))) END AS r FROM sk
UNION ALL
SELECT 'product_age_years' AS x, 'cv' AS y, CAST(count(*) FILTER (WHERE product_age_years IS NOT NULL AND cv IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE product_age_years IS NOT NULL AND cv IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN product_age_years END) > 0 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN cv END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN cv IS NOT NULL THEN product_age_years END, CASE WHEN product_age_years IS NOT NULL THEN cv END) / (stddev_samp(CASE WHEN cv IS NOT NULL THEN product_age_years END) * stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN cv END)))) END AS r FROM sk
UNION ALL
SELECT 'cv' AS x, 'total_qty' AS y, CAST(count(*) FILTER (WHERE cv IS NOT NULL AND total_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE cv IS NOT NULL AND total_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN total_qty IS NOT NULL THEN cv END) > 0 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN total_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN total_qty IS NOT NULL THEN cv END, CASE WHEN cv IS NOT NULL THEN total_qty END) / (stddev_samp(CASE WHEN total_qty IS NOT NULL THEN cv END) * stddev_samp(CASE WHEN cv IS NOT NULL THEN total_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'cv' AS x, 'mean_qty' AS y, CAST(count(*) FILTER (WHERE cv IS NOT NULL AND mean_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE cv IS NOT NULL AND mean_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN cv END) > 0 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN mean_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN mean_qty IS NOT NULL THEN cv END, CASE WHEN cv IS NOT NULL THEN mean_qty END) / (stddev_samp(CASE WHEN mean_qty IS NOT NULL THEN cv END) * stddev_samp(CASE WHEN cv IS NOT NULL THEN mean_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'cv' AS x, 'std_qty' AS y, CAST(count(*) FILTER (WHERE cv IS NOT NULL AND std_qty IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE cv IS NOT NULL AND std_qty IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN std_qty IS NOT NULL THEN cv END) > 0 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN std_qty END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN std_qty IS NOT NULL THEN cv END, CASE WHEN cv IS NOT NULL THEN std_qty END) / (stddev_samp(CASE WHEN std_qty IS NOT NULL THEN cv END) * stddev_samp(CASE WHEN cv IS NOT NULL THEN std_qty END)))) END AS r FROM sk
UNION ALL
SELECT 'cv' AS x, 'n_markets' AS y, CAST(count(*) FILTER (WHERE cv IS NOT NULL AND n_markets IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE cv IS NOT NULL AND n_markets IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_markets IS NOT NULL THEN cv END) > 0 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN n_markets END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_markets IS NOT NULL THEN cv END, CASE WHEN cv IS NOT NULL THEN n_markets END) / (stddev_samp(CASE WHEN n_markets IS NOT NULL THEN cv END) * stddev_samp(CASE WHEN cv IS NOT NULL THEN n_markets END)))) END AS r FROM sk
UNION ALL
SELECT 'cv' AS x, 'n_months' AS y, CAST(count(*) FILTER (WHERE cv IS NOT NULL AND n_months IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE cv IS NOT NULL AND n_months IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN n_months IS NOT NULL THEN cv END) > 0 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN n_months END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN n_months IS NOT NULL THEN cv END, CASE WHEN cv IS NOT NULL THEN n_months END) / (stddev_samp(CASE WHEN n_months IS NOT NULL THEN cv END) * stddev_samp(CASE WHEN cv IS NOT NULL THEN n_months END)))) END AS r FROM sk
UNION ALL
SELECT 'cv' AS x, 'product_age_years' AS y, CAST(count(*) FILTER (WHERE cv IS NOT NULL AND product_age_years IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE cv IS NOT NULL AND product_age_years IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN cv END) > 0 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN product_age_years END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN product_age_years IS NOT NULL THEN cv END, CASE WHEN cv IS NOT NULL THEN product_age_years END) / (stddev_samp(CASE WHEN product_age_years IS NOT NULL THEN cv END) * stddev_samp(CASE WHEN cv IS NOT NULL THEN product_age_years END)))) END AS r FROM sk
UNION ALL
SELECT 'cv' AS x, 'cv' AS y, CAST(count(*) FILTER (WHERE cv IS NOT NULL AND cv IS NOT NULL) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE cv IS NOT NULL AND cv IS NOT NULL) >= 2 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN cv END) > 0 AND stddev_samp(CASE WHEN cv IS NOT NULL THEN cv END) > 0 THEN greatest(-1.0, least(1.0, covar_samp(CASE WHEN cv IS NOT NULL THEN cv END, CASE WHEN cv IS NOT NULL THEN cv END) / (stddev_samp(CASE WHEN cv IS NOT NULL THEN cv END) * stddev_samp(CASE WHEN cv IS NOT NULL THEN cv END)))) END AS r FROM sk
)

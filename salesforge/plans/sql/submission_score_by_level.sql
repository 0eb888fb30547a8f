WITH a AS (SELECT ID, unique_code, coalesce(quantity, 0.0) AS y FROM horizon_actuals),
ok AS (SELECT submission_id FROM (SELECT submission_id, ID, count(*) AS c FROM forecast_submissions GROUP BY 1, 2) GROUP BY 1 HAVING max(c) = 1),
pr AS (SELECT f.submission_id, a.unique_code, a.y, coalesce(f.quantity, 0.0) AS p FROM forecast_submissions f JOIN a ON f.ID = a.ID WHERE f.submission_id IN (SELECT submission_id FROM ok)),
g AS (SELECT submission_id, CASE WHEN contains(unique_code, 'CAT') THEN 'category' ELSE 'product' END AS level, unique_code, CASE WHEN count(*) FILTER (WHERE y <> 0) = 0 AND count(*) FILTER (WHERE p <> 0) = 0 THEN NULL WHEN count(*) FILTER (WHERE y <> 0) = 0 THEN 1.0
  ELSE (sum(abs(y - p)) + 0.2 * abs(sum(y) - sum(p))) / (sum(abs(y)) + 0.8 * sum(abs(p)) + 1e-9) END AS v FROM pr GROUP BY 1, 2, 3)
SELECT submission_id, level, CAST(count(v) AS BIGINT) AS groups, coalesce(avg(v), 0.0) AS group_rwmape FROM g GROUP BY 1, 2

WITH a AS (SELECT ID, unique_code, coalesce(quantity, 0.0) AS y FROM horizon_actuals),
d AS (SELECT submission_id, max(c) > 1 AS dup FROM (SELECT submission_id, ID, count(*) AS c FROM forecast_submissions GROUP BY 1, 2) GROUP BY 1),
pr AS (SELECT f.submission_id, a.unique_code, a.y, coalesce(f.quantity, 0.0) AS p FROM forecast_submissions f JOIN a ON f.ID = a.ID),
m AS (SELECT submission_id, count(*) AS matched FROM pr GROUP BY 1),
g AS (SELECT submission_id, unique_code, CASE WHEN count(*) FILTER (WHERE y <> 0) = 0 AND count(*) FILTER (WHERE p <> 0) = 0 THEN NULL WHEN count(*) FILTER (WHERE y <> 0) = 0 THEN 1.0
  ELSE (sum(abs(y - p)) + 0.2 * abs(sum(y) - sum(p))) / (sum(abs(y)) + 0.8 * sum(abs(p)) + 1e-9) END AS v FROM pr GROUP BY 1, 2),
gs AS (SELECT submission_id, coalesce(avg(v), 0.0) AS gr FROM g GROUP BY 1)
SELECT d.submission_id, NOT d.dup AS valid, CAST(coalesce(m.matched, 0) AS BIGINT) AS matched_rows,
  CASE WHEN NOT d.dup THEN coalesce(gs.gr, 0.0) END AS group_rwmape, CASE WHEN NOT d.dup THEN 0.8775865632406377 / (coalesce(gs.gr, 0.0) + 1e-9) END AS score
FROM d LEFT JOIN m USING (submission_id) LEFT JOIN gs USING (submission_id)

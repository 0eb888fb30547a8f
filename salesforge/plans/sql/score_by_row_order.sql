WITH a AS (SELECT unique_code, coalesce(quantity, 0.0) AS y, row_number() OVER (ORDER BY ID) AS k FROM horizon_actuals),
f AS (SELECT submission_id, coalesce(quantity, 0.0) AS p, row_number() OVER (PARTITION BY submission_id ORDER BY ID, quantity NULLS FIRST) AS k
      FROM forecast_submissions WHERE ID IN (SELECT ID FROM horizon_actuals)),
n AS (SELECT s.submission_id, count(f.k) AS forecast_rows, (SELECT count(*) FROM a) AS actual_rows
      FROM (SELECT DISTINCT submission_id FROM forecast_submissions) s LEFT JOIN f ON s.submission_id = f.submission_id GROUP BY 1),
g AS (SELECT submission_id, unique_code, CASE WHEN count(*) FILTER (WHERE y <> 0) = 0 AND count(*) FILTER (WHERE p <> 0) = 0 THEN NULL WHEN count(*) FILTER (WHERE y <> 0) = 0 THEN 1.0
  ELSE (sum(abs(y - p)) + 0.2 * abs(sum(y) - sum(p))) / (sum(abs(y)) + 0.8 * sum(abs(p)) + 1e-9) END AS v FROM f JOIN a ON f.k = a.k GROUP BY 1, 2),
s AS (SELECT submission_id, coalesce(avg(v), 0.0) AS gr FROM g GROUP BY 1)
SELECT n.submission_id, forecast_rows = actual_rows AS valid, forecast_rows, actual_rows,
  CASE WHEN forecast_rows = actual_rows THEN gr END AS group_rwmape, CASE WHEN forecast_rows = actual_rows THEN 0.8775865632406377 / (gr + 1e-9) END AS score
FROM n LEFT JOIN s ON n.submission_id = s.submission_id

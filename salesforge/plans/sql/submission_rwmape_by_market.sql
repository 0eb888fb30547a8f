WITH a AS (SELECT ID, unique_code, coalesce(quantity, 0.0) AS y FROM horizon_actuals),
ok AS (SELECT submission_id FROM (SELECT submission_id, ID, count(*) AS c FROM forecast_submissions GROUP BY 1, 2) GROUP BY 1 HAVING max(c) = 1),
pr AS (SELECT f.submission_id, a.unique_code, a.y, coalesce(f.quantity, 0.0) AS p FROM forecast_submissions f JOIN a ON f.ID = a.ID WHERE f.submission_id IN (SELECT submission_id FROM ok)),
q AS (SELECT *, CASE WHEN strpos(unique_code, '-') > 0 THEN split_part(unique_code, '-', 1) ELSE unique_code END AS market FROM pr)
SELECT submission_id, market, CAST(count(*) AS BIGINT) AS rows, (sum(abs(y - p)) + 0.2 * abs(sum(y) - sum(p))) / (sum(abs(y)) + 0.8 * sum(abs(p)) + 1e-9) AS rwmape FROM q GROUP BY 1, 2
UNION ALL
SELECT submission_id, NULL, CAST(count(*) AS BIGINT), (sum(abs(y - p)) + 0.2 * abs(sum(y) - sum(p))) / (sum(abs(y)) + 0.8 * sum(abs(p)) + 1e-9) FROM q GROUP BY 1

WITH ids AS (SELECT submission_id, ID, count(*) AS c, count(*) FILTER (WHERE quantity IS NULL) AS nulls FROM forecast_submissions GROUP BY 1, 2),
ai AS (SELECT DISTINCT ID FROM horizon_actuals),
rep AS (SELECT count(*) AS r FROM (SELECT ID FROM horizon_actuals GROUP BY ID HAVING count(*) > 1)),
g AS (SELECT submission_id, sum(c) AS rows, count(*) FILTER (WHERE c > 1) AS duplicate_ids, count(*) FILTER (WHERE ID IN (SELECT ID FROM ai)) AS present,
             count(*) FILTER (WHERE ID NOT IN (SELECT ID FROM ai)) AS unknown_ids, sum(nulls) AS null_predictions FROM ids GROUP BY 1)
SELECT submission_id, CAST(rows AS BIGINT) AS rows, CAST(duplicate_ids AS BIGINT) AS duplicate_ids, CAST((SELECT count(*) FROM ai) - present AS BIGINT) AS missing_ids,
  CAST(unknown_ids AS BIGINT) AS unknown_ids, CAST(null_predictions AS BIGINT) AS null_predictions,
  duplicate_ids = 0 AND (SELECT count(*) FROM ai) - present = 0 AND unknown_ids = 0 AND (SELECT r FROM rep) = 0 AS aligned FROM g

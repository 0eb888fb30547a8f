WITH r AS (SELECT ID, unique_code, date, CASE WHEN contains(unique_code, 'CAT') THEN 'category' ELSE 'product' END AS level,
  CASE WHEN strpos(unique_code, '-') > 0 THEN split_part(unique_code, '-', 1) ELSE unique_code END AS market,
  CASE WHEN strpos(unique_code, '-') > 0 THEN substr(unique_code, strpos(unique_code, '-') + 1) END AS item FROM forecast_template) SELECT * FROM r

WITH q AS (SELECT quantile_cont(quantity, [0, 0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 1.0]) AS v FROM sales_feed)
SELECT CAST(p AS INTEGER) AS p, v[i] AS value FROM q, (SELECT unnest([0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100]) AS p, unnest(range(1, 12)) AS i)

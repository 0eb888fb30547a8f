SELECT min(date) AS first_date, max(date) AS last_date, CAST(count(DISTINCT date_trunc('month', date)) AS BIGINT) AS months, list_sort(list_distinct(list(CAST(year(date) AS INTEGER)))) AS years FROM sales_feed

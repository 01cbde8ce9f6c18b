SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, COUNT(*) AS "rows", COUNT(pageview_url) AS urls
FROM website_pageviews
GROUP BY ALL

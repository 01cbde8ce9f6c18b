SELECT DISTINCT *
FROM website_pageviews
WHERE created_at BETWEEN TIMESTAMP '2012-10-27' AND TIMESTAMP '2012-11-27'

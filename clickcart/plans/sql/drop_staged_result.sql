SELECT website_session_id, MIN(website_pageview_id) AS first_pageview
FROM website_pageviews
GROUP BY website_session_id

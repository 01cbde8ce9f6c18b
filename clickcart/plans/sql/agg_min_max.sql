SELECT pageview_url, MIN(website_pageview_id) AS first_id, MAX(website_pageview_id) AS last_id,
  MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM website_pageviews
GROUP BY pageview_url

SELECT h.website_session_id, CAST(year(h.created_at) AS INTEGER) AS year, CAST(month(h.created_at) AS INTEGER) AS month,
  CAST(COUNT(l.website_pageview_id) > 0 AS INTEGER) AS clicked
FROM website_pageviews h
LEFT JOIN website_pageviews l
  ON l.website_session_id = h.website_session_id AND l.website_pageview_id > h.website_pageview_id
WHERE h.pageview_url = '/products'
GROUP BY ALL

SELECT c.website_pageview_id, c.website_session_id,
  CAST(COUNT(l.website_pageview_id) > 0 AS INTEGER) AS has_later_pageview
FROM website_pageviews c
LEFT JOIN website_pageviews l
  ON l.website_session_id = c.website_session_id AND l.website_pageview_id > c.website_pageview_id
WHERE c.pageview_url = '/cart'
GROUP BY 1, 2

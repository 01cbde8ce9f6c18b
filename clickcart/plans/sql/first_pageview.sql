SELECT p.website_session_id, MIN(p.website_pageview_id) AS first_pageview
  FROM website_pageviews p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND p.pageview_url IN ('/home', '/lander-1')
    AND p.created_at < TIMESTAMP '2012-07-28'
    AND p.website_pageview_id >= (
      SELECT MIN(website_pageview_id) FROM website_pageviews WHERE pageview_url = '/lander-1')
  GROUP BY p.website_session_id

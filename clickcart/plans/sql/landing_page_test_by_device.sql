WITH landed AS (
  SELECT p.website_session_id, ANY_VALUE(s.device_type) AS device_type,
    arg_min(p.pageview_url, p.website_pageview_id) AS landing_page
  FROM website_pageviews p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND p.pageview_url IN ('/home', '/lander-1')
    AND p.created_at < TIMESTAMP '2012-07-28'
    AND p.website_pageview_id >= (
      SELECT MIN(website_pageview_id) FROM website_pageviews WHERE pageview_url = '/lander-1')
  GROUP BY p.website_session_id
)
SELECT device_type, landing_page, COUNT(DISTINCT l.website_session_id) AS sessions, COUNT(o.order_id) AS orders,
  ROUND(COUNT(o.order_id) / COUNT(DISTINCT l.website_session_id), 4) AS conv_rate,
  ROUND(SUM(o.price_usd) / COUNT(DISTINCT l.website_session_id), 2) AS revenue_per_session
FROM landed l LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.website_session_id = l.website_session_id
GROUP BY device_type, landing_page

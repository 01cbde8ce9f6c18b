WITH landed AS (
  SELECT p.website_session_id, arg_min(p.pageview_url, p.website_pageview_id) AS landing_page
  FROM website_pageviews p
  JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND p.pageview_url IN ('/home', '/lander-1')
    AND p.created_at < TIMESTAMP '2012-07-28'
    AND p.website_pageview_id >= (
      SELECT MIN(website_pageview_id) FROM website_pageviews WHERE pageview_url = '/lander-1')
  GROUP BY p.website_session_id
), rates AS (
  SELECT landing_page, COUNT(o.order_id) / COUNT(DISTINCT l.website_session_id) AS conversion
  FROM landed l LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.website_session_id = l.website_session_id
  GROUP BY landing_page
), lift AS (
  SELECT MAX(CASE WHEN landing_page = '/lander-1' THEN conversion END)
    - MAX(CASE WHEN landing_page = '/home' THEN conversion END) AS conv_lift
  FROM rates
), later AS (
  SELECT COUNT(DISTINCT s.website_session_id) AS later_sessions, AVG(o.price_usd) AS average_order_value
  FROM (SELECT DISTINCT * FROM website_sessions) s LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.website_session_id = s.website_session_id
  WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
    AND s.created_at >= TIMESTAMP '2012-07-28' AND s.created_at < TIMESTAMP '2012-11-27'
)
SELECT conv_lift, later_sessions, conv_lift * later_sessions AS extra_orders, average_order_value,
  conv_lift * later_sessions * average_order_value AS revenue_impact
FROM lift, later

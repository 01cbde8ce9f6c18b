WITH views AS (
  SELECT DISTINCT p.website_pageview_id, p.website_session_id, p.pageview_url, s.utm_source
  FROM website_pageviews p LEFT JOIN website_sessions s ON s.website_session_id = p.website_session_id
  WHERE p.pageview_url IN ('/billing', '/billing-2')
    AND p.created_at > TIMESTAMP '2012-09-10' AND p.created_at < TIMESTAMP '2012-11-10'
), pages AS (
  SELECT utm_source, pageview_url, COUNT(DISTINCT v.website_session_id) AS sessions,
    ROUND(COALESCE(SUM(o.price_usd), 0) / COUNT(DISTINCT v.website_session_id), 2) AS revenue
  FROM views v LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.website_session_id = v.website_session_id
  GROUP BY utm_source, pageview_url
)
SELECT utm_source,
  CAST(COALESCE(SUM(sessions) FILTER (pageview_url = '/billing'), 0) AS BIGINT) AS control_sessions,
  CAST(COALESCE(SUM(sessions) FILTER (pageview_url = '/billing-2'), 0) AS BIGINT) AS variant_sessions,
  MAX(revenue) FILTER (pageview_url = '/billing') AS control_revenue,
  MAX(revenue) FILTER (pageview_url = '/billing-2') AS variant_revenue,
  MAX(revenue) FILTER (pageview_url = '/billing-2') - MAX(revenue) FILTER (pageview_url = '/billing') AS lift
FROM pages
GROUP BY utm_source

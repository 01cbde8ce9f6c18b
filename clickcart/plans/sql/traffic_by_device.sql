-- Monthly gsearch sessions and orders before 2012-11-27, split into mobile and desktop.
SELECT CAST(year(s.created_at) AS INTEGER) AS year,
       CAST(month(s.created_at) AS INTEGER) AS month,
       COUNT(DISTINCT CASE WHEN s.device_type = 'mobile' THEN s.website_session_id END) AS mobile_sessions,
       COUNT(DISTINCT CASE WHEN s.device_type = 'mobile' THEN o.order_id END) AS mobile_orders,
       COUNT(DISTINCT CASE WHEN s.device_type = 'desktop' THEN s.website_session_id END) AS desktop_sessions,
       COUNT(DISTINCT CASE WHEN s.device_type = 'desktop' THEN o.order_id END) AS desktop_orders
FROM website_sessions AS s
LEFT JOIN shop_orders AS o ON o.website_session_id = s.website_session_id
WHERE s.utm_source = 'gsearch' AND s.created_at < TIMESTAMP '2012-11-27'
GROUP BY 1, 2

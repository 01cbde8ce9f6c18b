-- Monthly gsearch sessions and orders before 2012-11-27, split into brand and nonbrand.
SELECT CAST(year(s.created_at) AS INTEGER) AS year,
       CAST(month(s.created_at) AS INTEGER) AS month,
       COUNT(DISTINCT CASE WHEN s.utm_campaign = 'brand' THEN s.website_session_id END) AS brand_sessions,
       COUNT(DISTINCT CASE WHEN s.utm_campaign = 'brand' THEN o.order_id END) AS brand_orders,
       COUNT(DISTINCT CASE WHEN s.utm_campaign = 'nonbrand' THEN s.website_session_id END) AS nonbrand_sessions,
       COUNT(DISTINCT CASE WHEN s.utm_campaign = 'nonbrand' THEN o.order_id END) AS nonbrand_orders
FROM website_sessions AS s
LEFT JOIN shop_orders AS o ON o.website_session_id = s.website_session_id
WHERE s.utm_source = 'gsearch' AND s.created_at < TIMESTAMP '2012-11-27'
GROUP BY 1, 2

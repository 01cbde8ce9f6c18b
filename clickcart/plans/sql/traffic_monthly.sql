-- Monthly gsearch sessions before 2012-11-27 and the distinct orders they placed.
SELECT CAST(year(s.created_at) AS INTEGER) AS year,
       CAST(month(s.created_at) AS INTEGER) AS month,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders
FROM website_sessions AS s
LEFT JOIN shop_orders AS o ON o.website_session_id = s.website_session_id
WHERE s.utm_source = 'gsearch' AND s.created_at < TIMESTAMP '2012-11-27'
GROUP BY 1, 2

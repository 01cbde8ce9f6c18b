-- Monthly sessions, orders and revenue of new and of repeat visits.
WITH s AS (SELECT DISTINCT website_session_id, created_at, is_repeat_session FROM website_sessions),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders)
SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month,
       COUNT(DISTINCT CASE WHEN is_repeat_session = 0 THEN s.website_session_id END) AS new_sessions,
       COUNT(DISTINCT CASE WHEN is_repeat_session = 1 THEN s.website_session_id END) AS repeat_sessions,
       COUNT(CASE WHEN is_repeat_session = 0 THEN o.order_id END) AS new_orders,
       COUNT(CASE WHEN is_repeat_session = 1 THEN o.order_id END) AS repeat_orders,
       CAST(COALESCE(SUM(CASE WHEN is_repeat_session = 0 THEN o.price_usd END), 0) AS DECIMAL(22, 2)) AS new_revenue,
       CAST(COALESCE(SUM(CASE WHEN is_repeat_session = 1 THEN o.price_usd END), 0) AS DECIMAL(22, 2)) AS repeat_revenue
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2

-- Monthly conversion and revenue per session by device type.
WITH s AS (SELECT DISTINCT website_session_id, created_at, device_type FROM website_sessions),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
g AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month, s.device_type,
           COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(o.order_id) AS orders, SUM(o.price_usd) AS revenue
    FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2, 3
)
SELECT year, month, device_type, sessions, orders,
       CAST(orders AS DOUBLE) / sessions AS conv_rate, CAST(revenue AS DOUBLE) / sessions AS revenue_per_session
FROM g

-- Per user: first visit, visits, orders, revenue, refunds and net revenue over all time.
WITH s AS (SELECT DISTINCT website_session_id, user_id, created_at FROM website_sessions WHERE user_id IS NOT NULL),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
r AS (
    SELECT order_id, SUM(refund_amount_usd) AS refunded
    FROM (SELECT DISTINCT order_item_refund_id, order_id, refund_amount_usd FROM order_item_refunds) GROUP BY 1
),
u AS (
    SELECT user_id, arg_min(created_at, website_session_id) AS first_seen, COUNT(*) AS sessions
    FROM s GROUP BY 1
),
v AS (
    SELECT s.user_id, COUNT(o.order_id) AS orders, SUM(o.price_usd) AS revenue, SUM(r.refunded) AS refunded
    FROM s JOIN o ON o.website_session_id = s.website_session_id LEFT JOIN r ON r.order_id = o.order_id
    GROUP BY 1
)
SELECT u.user_id, u.first_seen, u.sessions, COALESCE(v.orders, 0) AS orders,
       CAST(COALESCE(v.revenue, 0) AS DECIMAL(22, 2)) AS revenue,
       CAST(COALESCE(v.refunded, 0) AS DECIMAL(22, 2)) AS refunded,
       CAST(COALESCE(v.revenue, 0) - COALESCE(v.refunded, 0) AS DECIMAL(22, 2)) AS net_revenue
FROM u LEFT JOIN v ON v.user_id = u.user_id

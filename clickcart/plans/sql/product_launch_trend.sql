-- Monthly orders, conversion, revenue per session and orders of products 1 and 2, for sessions
-- inside (2012-04-01, 2013-04-01).
WITH s AS (
    SELECT DISTINCT website_session_id, created_at FROM website_sessions
    WHERE created_at > TIMESTAMP '2012-04-01' AND created_at < TIMESTAMP '2013-04-01'
),
o AS (SELECT DISTINCT order_id, website_session_id, primary_product_id, price_usd FROM shop_orders),
g AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month,
           COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT s.website_session_id) AS sessions,
           CAST(SUM(o.price_usd) * 100 AS BIGINT) AS cents,
           COUNT(DISTINCT CASE WHEN o.primary_product_id = 1 THEN o.order_id END) AS product_one_orders,
           COUNT(DISTINCT CASE WHEN o.primary_product_id = 2 THEN o.order_id END) AS product_two_orders
    FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2
)
SELECT year, month, orders,
       CAST((2 * orders * 10000 + sessions) // (2 * sessions) AS DOUBLE) / 10000 AS conv_rate,
       CAST((2 * cents + sessions) // (2 * sessions) AS DOUBLE) / 100 AS revenue_per_session,
       product_one_orders, product_two_orders
FROM g

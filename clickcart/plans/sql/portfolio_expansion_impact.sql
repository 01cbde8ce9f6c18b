-- Conversion, order value, items per order and revenue per session for sessions in
-- [2013-11-12, 2014-01-12], before and after 2013-12-12, rounded to 3 places.
WITH s AS (
    SELECT DISTINCT website_session_id, created_at FROM website_sessions
    WHERE created_at BETWEEN TIMESTAMP '2013-11-12' AND TIMESTAMP '2014-01-12'
),
o AS (SELECT DISTINCT order_id, website_session_id, items_purchased, price_usd FROM shop_orders),
g AS (
    SELECT CASE WHEN s.created_at < TIMESTAMP '2013-12-12' THEN 'A. Pre_Cross_Sell' ELSE 'B. Post_Cross_Sell' END AS time_period,
           COUNT(DISTINCT s.website_session_id) AS n, COUNT(o.order_id) AS orders,
           SUM(o.items_purchased) AS items, CAST(SUM(o.price_usd) * 100 AS BIGINT) AS cents
    FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
    GROUP BY 1
)
SELECT time_period,
       CAST((2 * orders * 1000 + n) // (2 * n) AS DOUBLE) / 1000 AS conv_rate,
       CAST((2 * cents * 10 + orders) // (2 * NULLIF(orders, 0)) AS DOUBLE) / 1000 AS average_order_value,
       CAST((2 * items * 1000 + orders) // (2 * NULLIF(orders, 0)) AS DOUBLE) / 1000 AS products_per_order,
       CAST((2 * cents * 10 + n) // (2 * n) AS DOUBLE) / 1000 AS revenue_per_session
FROM g

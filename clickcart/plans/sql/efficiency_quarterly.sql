-- Quarterly conversion, revenue per order and revenue per session before 2015-01-01.
WITH s AS (
    SELECT DISTINCT website_session_id, created_at FROM website_sessions WHERE created_at < TIMESTAMP '2015-01-01'
),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
g AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(quarter(s.created_at) AS INTEGER) AS quarter,
           COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(o.order_id) AS orders,
           CAST(SUM(o.price_usd) * 100 AS BIGINT) AS cents
    FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2
)
SELECT year, quarter,
       CAST((2 * orders * 10000 + sessions) // (2 * sessions) AS DOUBLE) / 10000 AS session_to_order_conversion_rate,
       CAST((2 * CAST(cents AS HUGEINT) * 10000 + orders) // (2 * NULLIF(orders, 0)) AS DOUBLE) / 1000000 AS revenue_per_order,
       CAST((2 * CAST(cents AS HUGEINT) * 10000 + sessions) // (2 * sessions) AS DOUBLE) / 1000000 AS revenue_per_session
FROM g

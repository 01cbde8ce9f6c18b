-- Sessions, conversion and revenue per session of new and repeat visits in [2014-01-01, 2014-11-08].
WITH s AS (
    SELECT DISTINCT website_session_id, is_repeat_session FROM website_sessions
    WHERE created_at BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2014-11-08'
),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
g AS (
    SELECT s.is_repeat_session, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(o.order_id) AS orders,
           CAST(SUM(o.price_usd) * 100 AS BIGINT) AS cents
    FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
    GROUP BY 1
)
SELECT is_repeat_session, sessions,
       CAST((2 * orders * 10000 + sessions) // (2 * sessions) AS DOUBLE) / 10000 AS conversion_rate,
       CAST((2 * cents + sessions) // (2 * sessions) AS DOUBLE) / 100 AS revenue_per_session
FROM g

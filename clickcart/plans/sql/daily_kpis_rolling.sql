-- Daily sessions, orders (by order date) and revenue with trailing seven-day totals, every date
-- from the first to the last session date.
WITH s AS (
    SELECT CAST(created_at AS DATE) AS day, COUNT(DISTINCT website_session_id) AS sessions FROM website_sessions GROUP BY 1
),
o AS (
    SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS orders, SUM(price_usd) AS revenue
    FROM (SELECT DISTINCT order_id, created_at, price_usd FROM shop_orders) GROUP BY 1
),
cal AS (
    SELECT CAST(d AS DATE) AS day
    FROM range((SELECT MIN(day) FROM s), (SELECT MAX(day) FROM s) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)
),
daily AS (
    SELECT cal.day, COALESCE(s.sessions, 0) AS sessions, COALESCE(o.orders, 0) AS orders,
           CAST(COALESCE(o.revenue, 0) AS DECIMAL(22, 2)) AS revenue
    FROM cal LEFT JOIN s ON s.day = cal.day LEFT JOIN o ON o.day = cal.day
),
w AS (
    SELECT day, sessions, orders, revenue,
           SUM(sessions) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
           SUM(orders) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS o7,
           SUM(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS r7
    FROM daily
)
SELECT day, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders, revenue,
       CAST(s7 AS BIGINT) AS sessions_7d, CAST(o7 AS BIGINT) AS orders_7d, CAST(r7 AS DECIMAL(22, 2)) AS revenue_7d,
       CAST(o7 AS DOUBLE) / NULLIF(s7, 0) AS conv_rate_7d
FROM w

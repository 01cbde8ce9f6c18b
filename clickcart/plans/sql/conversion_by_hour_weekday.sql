-- Sessions per day and conversion by weekday (1 = Monday) and hour, sessions in [2012-09-15, 2012-11-15).
WITH s AS (
    SELECT DISTINCT website_session_id, created_at FROM website_sessions
    WHERE created_at >= TIMESTAMP '2012-09-15' AND created_at < TIMESTAMP '2012-11-15'
),
g AS (
    SELECT CAST(isodow(s.created_at) AS INTEGER) AS weekday, CAST(hour(s.created_at) AS INTEGER) AS hour,
           COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
    FROM s LEFT JOIN shop_orders AS o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2
),
cal AS (
    SELECT CAST(isodow(d) AS INTEGER) AS weekday, COUNT(*) AS days
    FROM range(DATE '2012-09-15', DATE '2012-11-15', INTERVAL 1 DAY) AS t(d)
    GROUP BY 1
)
SELECT g.weekday, g.hour, g.sessions, cal.days,
       CAST(g.sessions AS DOUBLE) / cal.days AS avg_sessions_per_day,
       g.orders, CAST(g.orders AS DOUBLE) / g.sessions AS conv_rate
FROM g JOIN cal ON cal.weekday = g.weekday

-- Orders per session of gsearch before 2012-11-27 by month of the year, rounded half up to 4 places.
WITH m AS (
    SELECT CAST(month(s.created_at) AS INTEGER) AS month,
           COUNT(DISTINCT o.order_id) AS n,
           COUNT(DISTINCT s.website_session_id) AS d
    FROM website_sessions AS s
    LEFT JOIN shop_orders AS o ON o.website_session_id = s.website_session_id
    WHERE s.utm_source = 'gsearch' AND s.created_at < TIMESTAMP '2012-11-27'
    GROUP BY 1
)
SELECT month, CAST((2 * n * 10000 + d) // (2 * NULLIF(d, 0)) AS DOUBLE) / 10000 AS session_order_ratio
FROM m

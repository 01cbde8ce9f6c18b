-- Monthly sessions that loaded /products, the share that went on to a later page, and their
-- orders per session; a session counts once per month of its /products loads.
WITH hits AS (
    SELECT website_session_id, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
           MIN(website_pageview_id) AS first_hit
    FROM website_pageviews WHERE pageview_url = '/products'
    GROUP BY 1, 2, 3
),
last_pv AS (SELECT website_session_id, MAX(website_pageview_id) AS last_id FROM website_pageviews GROUP BY 1),
sm AS (
    SELECT h.website_session_id, h.year, h.month, CASE WHEN l.last_id > h.first_hit THEN 1 ELSE 0 END AS clicked
    FROM hits AS h JOIN last_pv AS l ON l.website_session_id = h.website_session_id
),
g AS (
    SELECT sm.year, sm.month, COUNT(DISTINCT sm.website_session_id) AS n,
           COUNT(DISTINCT CASE WHEN sm.clicked = 1 THEN sm.website_session_id END) AS clicks,
           COUNT(DISTINCT o.order_id) AS orders
    FROM sm LEFT JOIN shop_orders AS o ON o.website_session_id = sm.website_session_id
    GROUP BY 1, 2
)
SELECT year, month, n AS sessions_products,
       CAST((2 * clicks * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS clickthrough_rate,
       CAST((2 * orders * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS products_orders_conversion_rate
FROM g

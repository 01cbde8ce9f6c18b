-- Sessions, orders and conversion per landing page (/home or /lander-1) of gsearch nonbrand
-- sessions, from the first /lander-1 pageview up to 2012-07-28.
WITH start AS (
    SELECT MIN(website_pageview_id) AS id FROM website_pageviews WHERE pageview_url = '/lander-1'
),
first_pv AS (
    SELECT p.website_session_id, MIN(p.website_pageview_id) AS first_id
    FROM website_pageviews AS p
    JOIN website_sessions AS s ON s.website_session_id = p.website_session_id
    WHERE p.website_pageview_id >= (SELECT id FROM start)
      AND p.created_at < TIMESTAMP '2012-07-28'
      AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
      AND p.pageview_url IN ('/home', '/lander-1')
    GROUP BY 1
),
landing AS (
    SELECT DISTINCT f.website_session_id, p.pageview_url AS landing_page
    FROM first_pv AS f JOIN website_pageviews AS p ON p.website_pageview_id = f.first_id
),
g AS (
    SELECT l.landing_page, COUNT(DISTINCT l.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
    FROM landing AS l LEFT JOIN shop_orders AS o ON o.website_session_id = l.website_session_id
    GROUP BY 1
)
SELECT landing_page, sessions, orders,
       CAST((2 * orders * 10000 + sessions) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 10000 AS conv_rate
FROM g

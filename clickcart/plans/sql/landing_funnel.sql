-- Funnel rates per landing page for gsearch nonbrand sessions started inside (2012-06-19, 2012-07-28).
WITH s AS (
    SELECT DISTINCT website_session_id
    FROM website_sessions
    WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
      AND created_at > TIMESTAMP '2012-06-19' AND created_at < TIMESTAMP '2012-07-28'
),
f AS (
    SELECT s.website_session_id,
           MAX(CASE WHEN p.pageview_url = '/home' THEN 1 ELSE 0 END) AS home,
           MAX(CASE WHEN p.pageview_url = '/lander-1' THEN 1 ELSE 0 END) AS lander,
           MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS c1,
           MAX(CASE WHEN p.pageview_url = '/the-classic-woolly-yak' THEN 1 ELSE 0 END) AS c2,
           MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS c3,
           MAX(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS c4,
           MAX(CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END) AS c5,
           MAX(CASE WHEN p.pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS c6
    FROM s LEFT JOIN website_pageviews AS p ON p.website_session_id = s.website_session_id
    GROUP BY 1
),
g AS (
    SELECT CASE WHEN home = 1 THEN 'seen_homepage' WHEN lander = 1 THEN 'seen_lander1' ELSE 'error' END AS landing_page,
           COUNT(*) AS n, SUM(c1) AS c1, SUM(c2) AS c2, SUM(c3) AS c3, SUM(c4) AS c4, SUM(c5) AS c5, SUM(c6) AS c6
    FROM f GROUP BY 1
)
SELECT landing_page, n AS sessions,
       CAST((2 * c1 * 10000 + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 10000 AS to_products_cvr,
       CAST((2 * c2 * 10000 + c1) // (2 * NULLIF(c1, 0)) AS DOUBLE) / 10000 AS to_product1_cvr,
       CAST((2 * c3 * 10000 + c2) // (2 * NULLIF(c2, 0)) AS DOUBLE) / 10000 AS to_cart_cvr,
       CAST((2 * c4 * 10000 + c3) // (2 * NULLIF(c3, 0)) AS DOUBLE) / 10000 AS to_shipping_cvr,
       CAST((2 * c5 * 10000 + c4) // (2 * NULLIF(c4, 0)) AS DOUBLE) / 10000 AS to_billing_cvr,
       CAST((2 * c6 * 10000 + c5) // (2 * NULLIF(c5, 0)) AS DOUBLE) / 10000 AS to_thankyou_cvr
FROM g

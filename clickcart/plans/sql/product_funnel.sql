-- Checkout funnel rates per product page seen, over pageviews in [2013-01-06, 2013-04-10].
WITH f AS (
    SELECT website_session_id,
           MAX(CASE WHEN pageview_url = '/the-classic-woolly-yak' THEN 1 ELSE 0 END) AS p1,
           MAX(CASE WHEN pageview_url = '/the-moonlit-cuddle-bear' THEN 1 ELSE 0 END) AS p2,
           MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS c1,
           MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS c2,
           MAX(CASE WHEN pageview_url = '/billing-2' THEN 1 ELSE 0 END) AS c3,
           MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS c4
    FROM website_pageviews
    WHERE created_at BETWEEN TIMESTAMP '2013-01-06' AND TIMESTAMP '2013-04-10'
    GROUP BY 1
),
g AS (
    SELECT CASE WHEN p1 = 1 AND p2 = 1 THEN 'both' WHEN p1 = 1 THEN 'product1' WHEN p2 = 1 THEN 'product2' END AS product_seen,
           COUNT(*) AS n, SUM(c1) AS c1, SUM(c2) AS c2, SUM(c3) AS c3, SUM(c4) AS c4
    FROM f WHERE p1 = 1 OR p2 = 1
    GROUP BY 1
)
SELECT product_seen,
       CAST((2 * c1 * 1000 + n) // (2 * NULLIF(n, 0)) AS DOUBLE) / 1000 AS product_page_click_rate,
       CAST((2 * c2 * 1000 + c1) // (2 * NULLIF(c1, 0)) AS DOUBLE) / 1000 AS cart_click_rate,
       CAST((2 * c3 * 1000 + c2) // (2 * NULLIF(c2, 0)) AS DOUBLE) / 1000 AS shipping_click_rate,
       CAST((2 * c4 * 1000 + c3) // (2 * NULLIF(c3, 0)) AS DOUBLE) / 1000 AS billing_click_rate
FROM g

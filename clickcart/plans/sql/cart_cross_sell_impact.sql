-- Cart clickthrough, items per order and order value around 2013-09-25, for /cart pageviews in
-- [2013-08-25, 2013-10-25]; each (session, period) pairs with every order of the session.
WITH hits AS (
    SELECT DISTINCT website_pageview_id, website_session_id,
           CASE WHEN created_at < TIMESTAMP '2013-09-25' THEN 'Pre_Cross_Sell' ELSE 'Post_Cross_Sell' END AS period
    FROM website_pageviews
    WHERE pageview_url = '/cart' AND created_at BETWEEN TIMESTAMP '2013-08-25' AND TIMESTAMP '2013-10-25'
),
sp AS (
    SELECT h.website_session_id, h.period,
           MAX(CASE WHEN later.website_pageview_id IS NOT NULL THEN 1 ELSE 0 END) AS clicked
    FROM hits AS h
    LEFT JOIN website_pageviews AS later
           ON later.website_session_id = h.website_session_id
          AND later.website_pageview_id > h.website_pageview_id
          AND later.pageview_url IS NOT NULL
    GROUP BY 1, 2
),
o AS (SELECT DISTINCT order_id, website_session_id, items_purchased, price_usd FROM shop_orders),
pairs AS (
    SELECT sp.period, sp.website_session_id, sp.clicked, o.order_id, o.items_purchased, o.price_usd
    FROM sp LEFT JOIN o ON o.website_session_id = sp.website_session_id
),
g AS (
    SELECT period, COUNT(DISTINCT website_session_id) AS n, SUM(clicked) AS clicks,
           COUNT(order_id) AS orders, SUM(items_purchased) AS items, CAST(SUM(price_usd) * 100 AS BIGINT) AS cents
    FROM pairs GROUP BY 1
)
SELECT period, n AS cart_sessions,
       CAST(clicks AS DOUBLE) AS clickthroughs,
       CAST((2 * clicks * 1000 + n) // (2 * n) AS DOUBLE) / 1000 AS cart_clickthrough_ratio,
       CAST((2 * items * 1000 + orders) // (2 * NULLIF(orders, 0)) AS DOUBLE) / 1000 AS products_per_order,
       CAST((2 * cents * 10 + orders) // (2 * NULLIF(orders, 0)) AS DOUBLE) / 1000 AS average_order_value,
       CAST((2 * cents * 10 + orders * n) // (2 * NULLIF(orders * n, 0)) AS DOUBLE) / 1000 AS revenue_per_cart_session
FROM g
ORDER BY period DESC

-- Each visit with its channel, pages, orders, costs and refunds.
WITH s AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY website_session_id) AS n
    FROM (SELECT DISTINCT * FROM website_sessions)
),
p AS (
    SELECT website_session_id, COUNT(*) AS pageviews,
           FIRST(pageview_url ORDER BY website_pageview_id) AS landing_page,
           FIRST(pageview_url ORDER BY website_pageview_id DESC) AS exit_page,
           COUNT(*) > 200 OR COALESCE(BOOL_OR(pageview_url IN ('/robots.txt', '/sitemap.xml', '/wp-login.php')), FALSE) AS is_crawler
    FROM (SELECT DISTINCT * FROM website_pageviews) GROUP BY 1
),
r AS (SELECT order_id, SUM(refund_amount_usd) AS refunded FROM (SELECT DISTINCT * FROM order_item_refunds) GROUP BY 1),
o AS (
    SELECT website_session_id, COUNT(*) AS orders, SUM(price_usd) AS revenue, SUM(cogs_usd) AS cogs, SUM(refunded) AS refunded
    FROM (SELECT DISTINCT * FROM shop_orders) LEFT JOIN r USING (order_id) GROUP BY 1
)
SELECT website_session_id, created_at, user_id, CASE WHEN user_id IS NOT NULL THEN n END AS visit_number, device_type,
       CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example') THEN 'organic_search'
            WHEN utm_source = 'socialbook' THEN 'paid_social'
            WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
            WHEN utm_campaign = 'brand' THEN 'paid_brand'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
       END AS channel,
       landing_page, exit_page, COALESCE(pageviews, 0) AS pageviews, COALESCE(is_crawler, FALSE) AS is_crawler,
       COALESCE(orders, 0) AS orders, COALESCE(revenue, 0) AS revenue, COALESCE(cogs, 0) AS cogs, COALESCE(refunded, 0) AS refunded
FROM s LEFT JOIN p USING (website_session_id) LEFT JOIN o USING (website_session_id)

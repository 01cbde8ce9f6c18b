-- Quarterly orders before 2015-01-01 per order-rule channel of their session, by order time.
WITH o AS (
    SELECT DISTINCT order_id, website_session_id, created_at FROM shop_orders WHERE created_at < TIMESTAMP '2015-01-01'
),
s AS (
    SELECT DISTINCT website_session_id,
           CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
                WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
                WHEN utm_source = 'socialbook' THEN 'paid_social'
                WHEN utm_campaign = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
                WHEN utm_source IS NULL THEN 'organic_search'
           END AS channel
    FROM website_sessions
)
SELECT CAST(year(o.created_at) AS INTEGER) AS year, CAST(quarter(o.created_at) AS INTEGER) AS quarter,
       COUNT(DISTINCT CASE WHEN channel = 'gsearch_nonbrand' THEN o.order_id END) AS gsearch__nonbrand_orders,
       COUNT(DISTINCT CASE WHEN channel = 'bsearch_nonbrand' THEN o.order_id END) AS bsearch__nonbrand_orders,
       COUNT(DISTINCT CASE WHEN channel = 'paid_social' THEN o.order_id END) AS paid_social_orders,
       COUNT(DISTINCT CASE WHEN channel = 'organic_search' THEN o.order_id END) AS organic_search_orders,
       COUNT(DISTINCT CASE WHEN channel = 'paid_brand' THEN o.order_id END) AS paid_brand_orders,
       COUNT(DISTINCT CASE WHEN channel = 'direct_type_in' THEN o.order_id END) AS direct_type_in_orders
FROM o JOIN s ON s.website_session_id = o.website_session_id
GROUP BY 1, 2

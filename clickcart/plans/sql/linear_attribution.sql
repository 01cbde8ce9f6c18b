-- Orders and revenue split evenly over the buyer's sessions in the 30 days up to each order.
WITH s AS (
    SELECT DISTINCT website_session_id, user_id, created_at,
           CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example') THEN 'organic_search'
                WHEN utm_source = 'socialbook' THEN 'paid_social'
                WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
                WHEN utm_campaign = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
                ELSE 'other'
           END AS channel
    FROM website_sessions
),
o AS (SELECT DISTINCT order_id, website_session_id, created_at, price_usd FROM shop_orders),
t AS (
    SELECT DISTINCT o.order_id, o.price_usd, cand.website_session_id AS touch, cand.channel
    FROM o JOIN s AS own ON own.website_session_id = o.website_session_id
    JOIN s AS cand
      ON cand.website_session_id = own.website_session_id
      OR (own.user_id IS NOT NULL AND cand.user_id = own.user_id
          AND cand.website_session_id <= own.website_session_id
          AND cand.created_at >= o.created_at - INTERVAL 2592000 SECOND)
),
k AS (SELECT order_id, COUNT(*) AS k FROM t GROUP BY 1)
SELECT t.channel, SUM(1.0 / k.k) AS attributed_orders, SUM(CAST(t.price_usd AS DOUBLE) / k.k) AS attributed_revenue
FROM t JOIN k ON k.order_id = t.order_id
GROUP BY 1

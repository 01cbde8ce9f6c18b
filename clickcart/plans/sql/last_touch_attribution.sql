-- Monthly orders and revenue credited to the latest non-direct session of the buyer up to the
-- ordering session, or the ordering session itself.
WITH s AS (
    SELECT DISTINCT website_session_id, user_id,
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
c AS (
    SELECT o.order_id, o.created_at, o.price_usd, own.channel AS own_channel,
           arg_max(cand.channel, cand.website_session_id) AS touch_channel
    FROM o JOIN s AS own ON own.website_session_id = o.website_session_id
    LEFT JOIN s AS cand
           ON cand.channel <> 'direct_type_in'
          AND ((own.user_id IS NOT NULL AND cand.user_id = own.user_id AND cand.website_session_id <= own.website_session_id)
               OR (own.user_id IS NULL AND cand.website_session_id = own.website_session_id))
    GROUP BY 1, 2, 3, 4
)
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       COALESCE(touch_channel, own_channel) AS channel, COUNT(*) AS orders, CAST(SUM(price_usd) AS DECIMAL(22, 2)) AS revenue
FROM c GROUP BY 1, 2, 3

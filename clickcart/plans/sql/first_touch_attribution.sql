-- Monthly orders and revenue credited to the visit channel of each buyer's first session.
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
f AS (SELECT user_id, arg_min(channel, website_session_id) AS channel FROM s WHERE user_id IS NOT NULL GROUP BY 1),
o AS (SELECT DISTINCT order_id, website_session_id, created_at, price_usd FROM shop_orders)
SELECT CAST(year(o.created_at) AS INTEGER) AS year, CAST(month(o.created_at) AS INTEGER) AS month, f.channel,
       COUNT(*) AS orders, CAST(SUM(o.price_usd) AS DECIMAL(22, 2)) AS revenue
FROM o JOIN s ON s.website_session_id = o.website_session_id JOIN f ON f.user_id = s.user_id
GROUP BY 1, 2, 3

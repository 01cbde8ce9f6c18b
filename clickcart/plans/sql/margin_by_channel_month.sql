-- Monthly revenue, cost, refunds and net margin per visit channel of the ordering session.
WITH o AS (SELECT DISTINCT order_id, website_session_id, created_at, price_usd, cogs_usd FROM shop_orders),
s AS (
    SELECT DISTINCT website_session_id,
           CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example') THEN 'organic_search'
                WHEN utm_source = 'socialbook' THEN 'paid_social'
                WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
                WHEN utm_campaign = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
                ELSE 'other'
           END AS channel
    FROM website_sessions
),
r AS (
    SELECT order_id, SUM(refund_amount_usd) AS refunded
    FROM (SELECT DISTINCT order_item_refund_id, order_id, refund_amount_usd FROM order_item_refunds) GROUP BY 1
),
j AS (
    SELECT o.*, COALESCE(s.channel, 'unknown') AS channel, r.refunded
    FROM o LEFT JOIN s ON s.website_session_id = o.website_session_id LEFT JOIN r ON r.order_id = o.order_id
)
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, channel,
       COUNT(*) AS orders,
       CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(22, 2)) AS revenue,
       CAST(COALESCE(SUM(cogs_usd), 0) AS DECIMAL(22, 2)) AS cogs,
       CAST(COALESCE(SUM(refunded), 0) AS DECIMAL(22, 2)) AS refunded,
       CAST(COALESCE(SUM(price_usd), 0) - COALESCE(SUM(cogs_usd), 0) - COALESCE(SUM(refunded), 0) AS DECIMAL(22, 2)) AS net_margin
FROM j GROUP BY 1, 2, 3

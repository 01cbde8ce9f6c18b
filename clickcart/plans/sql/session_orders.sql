-- One row per session with its distinct orders, items, revenue and cost.
WITH s AS (SELECT DISTINCT website_session_id, created_at FROM website_sessions),
o AS (SELECT DISTINCT order_id, website_session_id, items_purchased, price_usd, cogs_usd FROM shop_orders)
SELECT s.website_session_id, s.created_at,
       COUNT(o.order_id) AS orders,
       CAST(COALESCE(SUM(o.items_purchased), 0) AS BIGINT) AS items,
       CAST(SUM(o.price_usd) AS DECIMAL(22, 2)) AS revenue,
       CAST(SUM(o.cogs_usd) AS DECIMAL(22, 2)) AS cogs
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2

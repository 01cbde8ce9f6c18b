-- Distinct ids whose references point to nothing, one row per check.
WITH s AS (SELECT DISTINCT website_session_id, user_id FROM website_sessions),
o AS (SELECT DISTINCT order_id, website_session_id FROM shop_orders),
i AS (SELECT DISTINCT order_item_id, order_id FROM order_items),
r AS (SELECT DISTINCT order_item_refund_id, order_item_id, order_id FROM order_item_refunds),
p AS (SELECT DISTINCT website_pageview_id, website_session_id FROM website_pageviews)
SELECT 'orders_without_session' AS check_name, COUNT(*) AS violations FROM o WHERE website_session_id NOT IN (SELECT website_session_id FROM s)
UNION ALL SELECT 'pageviews_without_session', COUNT(*) FROM p WHERE website_session_id NOT IN (SELECT website_session_id FROM s)
UNION ALL SELECT 'items_without_order', COUNT(*) FROM i WHERE order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'orders_without_items', COUNT(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM i)
UNION ALL SELECT 'refunds_without_item', COUNT(*) FROM r WHERE order_item_id NOT IN (SELECT order_item_id FROM i)
UNION ALL SELECT 'refunds_order_mismatch', COUNT(*) FROM r JOIN i ON i.order_item_id = r.order_item_id WHERE r.order_id <> i.order_id
UNION ALL SELECT 'sessions_without_user', COUNT(*) FROM s WHERE user_id IS NULL

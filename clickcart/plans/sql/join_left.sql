SELECT s.website_session_id, s.created_at, o.order_id
FROM (SELECT DISTINCT * FROM website_sessions) s LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o USING (website_session_id)

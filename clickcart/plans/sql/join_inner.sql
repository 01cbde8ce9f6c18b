SELECT o.website_session_id, o.order_id, o.price_usd, s.device_type
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM website_sessions) s USING (website_session_id)

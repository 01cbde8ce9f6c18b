SELECT o.order_id, o.primary_product_id, i.product_id AS addon_product_id
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id AND i.is_primary_item = 0

-- Each order with each of its add-on items, or once with none.
WITH o AS (SELECT DISTINCT order_id, primary_product_id FROM shop_orders),
a AS (SELECT DISTINCT order_item_id, order_id, product_id FROM order_items WHERE is_primary_item = 0)
SELECT o.order_id, o.primary_product_id, a.order_item_id AS cross_sell_item_id, a.product_id AS cross_sell_product_id
FROM o LEFT JOIN a ON a.order_id = o.order_id

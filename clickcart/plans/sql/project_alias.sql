SELECT order_id AS "order", created_at AS ordered_at, price_usd - cogs_usd AS margin_usd
FROM (SELECT DISTINCT * FROM shop_orders)

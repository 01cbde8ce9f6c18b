SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, AVG(price_usd) AS average_order_value, AVG(items_purchased) AS items_per_order
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY ALL

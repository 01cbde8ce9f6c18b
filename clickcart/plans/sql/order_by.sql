SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, COUNT(DISTINCT order_id) AS orders
FROM shop_orders
GROUP BY ALL
ORDER BY year, month

SELECT COUNT(*) AS orders, MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM (SELECT DISTINCT * FROM shop_orders)

SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, SUM(price_usd) AS revenue, SUM(cogs_usd) AS cogs
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY ALL

-- Monthly orders, revenue and order share per primary product, with days since its launch.
WITH o AS (SELECT DISTINCT order_id, created_at, primary_product_id, price_usd FROM shop_orders),
g AS (
    SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, primary_product_id,
           COUNT(*) AS orders, CAST(SUM(price_usd) AS DECIMAL(22, 2)) AS revenue
    FROM o GROUP BY 1, 2, 3
)
SELECT g.year, g.month, g.primary_product_id, p.product_name, g.orders, g.revenue,
       CAST(g.orders AS DOUBLE) / SUM(g.orders) OVER (PARTITION BY g.year, g.month) AS order_share,
       CAST(date_diff('day', CAST(p.created_at AS DATE), make_date(g.year, g.month, 1)) AS INTEGER) AS days_since_launch
FROM g LEFT JOIN products AS p ON p.product_id = g.primary_product_id

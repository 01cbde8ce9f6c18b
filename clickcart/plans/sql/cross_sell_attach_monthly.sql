-- Monthly orders, the share carrying an add-on item and the add-ons' revenue.
WITH o AS (SELECT DISTINCT order_id, created_at FROM shop_orders),
a AS (
    SELECT order_id, SUM(price_usd) AS addon_revenue
    FROM (SELECT DISTINCT order_item_id, order_id, price_usd FROM order_items WHERE is_primary_item = 0) GROUP BY 1
),
g AS (
    SELECT CAST(year(o.created_at) AS INTEGER) AS year, CAST(month(o.created_at) AS INTEGER) AS month,
           COUNT(*) AS orders, COUNT(a.order_id) AS orders_with_addon, SUM(a.addon_revenue) AS addon_revenue
    FROM o LEFT JOIN a ON a.order_id = o.order_id GROUP BY 1, 2
)
SELECT year, month, orders, orders_with_addon,
       CAST((2 * orders_with_addon * 10000 + orders) // (2 * orders) AS DOUBLE) / 10000 AS attach_rate,
       CAST(COALESCE(addon_revenue, 0) AS DECIMAL(22, 2)) AS addon_revenue
FROM g

-- Per primary product, orders after 2014-12-05 and how many carried each add-on product.
WITH o AS (
    SELECT DISTINCT order_id, primary_product_id FROM shop_orders WHERE created_at > TIMESTAMP '2014-12-05'
),
a AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE is_primary_item = 0),
p AS (SELECT o.order_id, o.primary_product_id, a.product_id FROM o LEFT JOIN a ON a.order_id = o.order_id),
g AS (
    SELECT primary_product_id, COUNT(DISTINCT order_id) AS n,
           COUNT(DISTINCT CASE WHEN product_id IS NULL THEN order_id END) AS c0,
           COUNT(DISTINCT CASE WHEN product_id = 1 THEN order_id END) AS c1,
           COUNT(DISTINCT CASE WHEN product_id = 2 THEN order_id END) AS c2,
           COUNT(DISTINCT CASE WHEN product_id = 3 THEN order_id END) AS c3,
           COUNT(DISTINCT CASE WHEN product_id = 4 THEN order_id END) AS c4
    FROM p GROUP BY 1
)
SELECT primary_product_id, n AS total_orders,
       c0 AS cross_sell_orders_product_none, c1 AS cross_sell_orders_product_1, c2 AS cross_sell_orders_product_2,
       c3 AS cross_sell_orders_product_3, c4 AS cross_sell_orders_product_4,
       CAST((2 * c0 * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS cross_sell_pct_product_none,
       CAST((2 * c1 * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS cross_sell_pct_product_1,
       CAST((2 * c2 * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS cross_sell_pct_product_2,
       CAST((2 * c3 * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS cross_sell_pct_product_3,
       CAST((2 * c4 * 10000 + n) // (2 * n) AS DOUBLE) / 10000 AS cross_sell_pct_product_4
FROM g

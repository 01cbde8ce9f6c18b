-- Monthly items sold before 2014-10-15 and their refund rate, per product 1 to 4; each item pairs
-- with each of its refunds.
WITH i AS (
    SELECT DISTINCT order_item_id, created_at, product_id FROM order_items
    WHERE created_at < TIMESTAMP '2014-10-15'
),
r AS (SELECT DISTINCT order_item_refund_id, order_item_id FROM order_item_refunds),
p AS (
    SELECT CAST(year(i.created_at) AS INTEGER) AS year, CAST(month(i.created_at) AS INTEGER) AS month,
           i.product_id, r.order_item_refund_id
    FROM i LEFT JOIN r ON r.order_item_id = i.order_item_id
),
g AS (
    SELECT year, month,
           COUNT(CASE WHEN product_id = 1 THEN 1 END) AS n1, COUNT(CASE WHEN product_id = 1 THEN order_item_refund_id END) AS r1,
           COUNT(CASE WHEN product_id = 2 THEN 1 END) AS n2, COUNT(CASE WHEN product_id = 2 THEN order_item_refund_id END) AS r2,
           COUNT(CASE WHEN product_id = 3 THEN 1 END) AS n3, COUNT(CASE WHEN product_id = 3 THEN order_item_refund_id END) AS r3,
           COUNT(CASE WHEN product_id = 4 THEN 1 END) AS n4, COUNT(CASE WHEN product_id = 4 THEN order_item_refund_id END) AS r4
    FROM p GROUP BY 1, 2
)
SELECT year, month,
       n1 AS p1_orders, CAST((2 * r1 * 1000 + n1) // (2 * NULLIF(n1, 0)) AS DOUBLE) / 1000 AS product1_refund_rate,
       n2 AS p2_orders, CAST((2 * r2 * 1000 + n2) // (2 * NULLIF(n2, 0)) AS DOUBLE) / 1000 AS product2_refund_rate,
       n3 AS p3_orders, CAST((2 * r3 * 1000 + n3) // (2 * NULLIF(n3, 0)) AS DOUBLE) / 1000 AS product3_refund_rate,
       n4 AS p4_orders, CAST((2 * r4 * 1000 + n4) // (2 * NULLIF(n4, 0)) AS DOUBLE) / 1000 AS product4_refund_rate
FROM g

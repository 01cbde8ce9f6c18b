-- Support, confidence and lift of ordered product pairs bought in the same order.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, COUNT(*) AS baskets FROM b GROUP BY 1),
p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS both_
    FROM b AS x JOIN b AS y ON x.order_id = y.order_id AND x.product_id <> y.product_id
    GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.both_ AS orders_with_both,
       CAST(p.both_ AS DOUBLE) / n.n AS support,
       CAST(p.both_ AS DOUBLE) / ca.baskets AS confidence,
       (CAST(p.both_ AS DOUBLE) / ca.baskets) / (CAST(cb.baskets AS DOUBLE) / n.n) AS lift
FROM p CROSS JOIN n JOIN c AS ca ON ca.product_id = p.product_a JOIN c AS cb ON cb.product_id = p.product_b

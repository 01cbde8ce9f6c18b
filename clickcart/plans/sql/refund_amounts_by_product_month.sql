-- Monthly refunds per product by refund time; refunds of unknown items under a NULL product.
WITH r AS (SELECT DISTINCT order_item_refund_id, order_item_id, created_at, refund_amount_usd FROM order_item_refunds),
i AS (SELECT DISTINCT order_item_id, product_id, price_usd FROM order_items)
SELECT i.product_id, CAST(year(r.created_at) AS INTEGER) AS year, CAST(month(r.created_at) AS INTEGER) AS month,
       COUNT(*) AS refunds, COUNT(DISTINCT r.order_item_id) AS refunded_items,
       CAST(SUM(r.refund_amount_usd) AS DECIMAL(22, 2)) AS refund_amount,
       COUNT(CASE WHEN r.refund_amount_usd = i.price_usd THEN 1 END) AS full_refunds
FROM r LEFT JOIN i ON i.order_item_id = r.order_item_id
GROUP BY 1, 2, 3

-- Every item sold with each of its refunds, or once with no refund.
WITH i AS (SELECT DISTINCT order_item_id, order_id, product_id, created_at, price_usd FROM order_items),
r AS (SELECT DISTINCT order_item_refund_id, order_item_id, created_at, refund_amount_usd FROM order_item_refunds)
SELECT i.order_item_id, i.order_id, i.product_id, i.created_at, i.price_usd,
       r.order_item_refund_id, r.created_at AS refunded_at, r.refund_amount_usd
FROM i LEFT JOIN r ON r.order_item_id = i.order_item_id

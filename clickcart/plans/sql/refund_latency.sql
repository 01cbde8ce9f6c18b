-- Per product, refunds of known items and the calendar days from sale to refund.
WITH r AS (SELECT DISTINCT order_item_refund_id, order_item_id, created_at FROM order_item_refunds),
i AS (SELECT DISTINCT order_item_id, product_id, created_at FROM order_items),
d AS (
    SELECT i.product_id, date_diff('day', CAST(i.created_at AS DATE), CAST(r.created_at AS DATE)) AS days
    FROM r JOIN i ON i.order_item_id = r.order_item_id
)
SELECT product_id, COUNT(*) AS refunds, AVG(days) AS avg_days, CAST(MIN(days) AS INTEGER) AS min_days,
       CAST(MAX(days) AS INTEGER) AS max_days, COUNT(CASE WHEN days <= 30 THEN 1 END) AS within_30_days
FROM d GROUP BY 1

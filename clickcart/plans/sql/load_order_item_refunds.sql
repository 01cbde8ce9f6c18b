-- Clean refunds: valid rows once each, leaving out ids whose rows disagree.
WITH v AS (
    SELECT DISTINCT * FROM order_item_refunds
    WHERE order_item_refund_id IS NOT NULL AND created_at IS NOT NULL AND order_item_id IS NOT NULL
      AND order_id IS NOT NULL AND refund_amount_usd >= 0
)
SELECT * FROM v
WHERE order_item_refund_id IN (SELECT order_item_refund_id FROM v GROUP BY 1 HAVING COUNT(*) = 1)

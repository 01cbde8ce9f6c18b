-- Clean items: valid rows once each, leaving out ids whose rows disagree.
WITH v AS (
    SELECT DISTINCT * FROM order_items
    WHERE order_item_id IS NOT NULL AND created_at IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
      AND is_primary_item IN (0, 1) AND price_usd >= 0 AND cogs_usd >= 0
)
SELECT * FROM v
WHERE order_item_id IN (SELECT order_item_id FROM v GROUP BY 1 HAVING COUNT(*) = 1)

-- Clean orders: valid rows once each, leaving out ids whose rows disagree.
WITH v AS (
    SELECT DISTINCT * FROM shop_orders
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND website_session_id IS NOT NULL
      AND primary_product_id IS NOT NULL AND items_purchased >= 1 AND price_usd >= 0 AND cogs_usd >= 0
)
SELECT * FROM v
WHERE order_id IN (SELECT order_id FROM v GROUP BY 1 HAVING COUNT(*) = 1)

SELECT DISTINCT r.order_item_refund_id,
  CAST(r.created_at AS DATE) - CAST(i.created_at AS DATE) AS days_to_refund
FROM order_item_refunds r JOIN order_items i USING (order_item_id)

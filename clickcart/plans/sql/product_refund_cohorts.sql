WITH sold AS (
  SELECT order_item_id, product_id, created_at, CAST(date_trunc('month', created_at) AS DATE) AS sale_month
  FROM (SELECT DISTINCT * FROM order_items)
), refunded AS (
  SELECT product_id, sale_month,
    GREATEST(CAST(r.created_at AS DATE) - CAST(s.created_at AS DATE), 0) // 7 AS week
  FROM sold s JOIN (SELECT DISTINCT * FROM order_item_refunds) r USING (order_item_id)
), cohorts AS (
  SELECT product_id, sale_month, COUNT(*) AS items_sold FROM sold GROUP BY ALL
), weeks AS (
  SELECT c.*, UNNEST(generate_series(0, COALESCE(
    (SELECT MAX(week) FROM refunded r WHERE r.product_id = c.product_id AND r.sale_month = c.sale_month), 0))) AS week
  FROM cohorts c
)
SELECT w.product_id, w.sale_month, CAST(w.week AS INTEGER) AS weeks_since_sale, w.items_sold,
  COUNT(*) FILTER (r.week = w.week) AS refunds,
  COUNT(*) FILTER (r.week = w.week) / w.items_sold AS refund_rate,
  COUNT(*) FILTER (r.week <= w.week) / w.items_sold AS cumulative_refund_rate
FROM weeks w LEFT JOIN refunded r ON r.product_id = w.product_id AND r.sale_month = w.sale_month
GROUP BY w.product_id, w.sale_month, w.week, w.items_sold

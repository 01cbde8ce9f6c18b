-- Buyers by month of their first order and the share with two or more orders.
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders WHERE user_id IS NOT NULL),
b AS (
    SELECT user_id, CAST(date_trunc('month', arg_min(created_at, order_id)) AS DATE) AS first_order_month, COUNT(*) AS n
    FROM o GROUP BY 1
)
SELECT first_order_month, COUNT(*) AS buyers, COUNT(CASE WHEN n >= 2 THEN 1 END) AS repeat_buyers,
       CAST(COUNT(CASE WHEN n >= 2 THEN 1 END) AS DOUBLE) / COUNT(*) AS repeat_rate,
       CAST(SUM(n) AS DOUBLE) / COUNT(*) AS avg_orders
FROM b GROUP BY 1

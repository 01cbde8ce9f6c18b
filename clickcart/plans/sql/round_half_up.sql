-- Whole cents keep the halves exact: floor((2x + 1) / 2) rounds x half up.
WITH m AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, CAST(SUM(price_usd) * 100 AS BIGINT) AS cents, COUNT(*) AS n
  FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY ALL
)
SELECT year, month,
  ((2 * cents * 1 + 100 * n) // (200 * n)) / 1 AS revenue_per_order_0,
  ((2 * cents * 100 + 100 * n) // (200 * n)) / 100 AS revenue_per_order_2,
  ((2 * cents * 1000 + 100 * n) // (200 * n)) / 1000 AS revenue_per_order_3
FROM m

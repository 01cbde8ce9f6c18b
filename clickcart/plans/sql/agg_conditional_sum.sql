SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
  SUM(CASE WHEN product_id = 1 THEN price_usd END) AS revenue_product1,
  SUM(CASE WHEN product_id = 2 THEN price_usd END) AS revenue_product2,
  SUM(CASE WHEN product_id = 3 THEN price_usd END) AS revenue_product3,
  SUM(CASE WHEN product_id = 4 THEN price_usd END) AS revenue_product4
FROM (SELECT DISTINCT * FROM order_items)
GROUP BY ALL

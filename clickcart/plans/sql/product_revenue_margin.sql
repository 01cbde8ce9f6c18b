-- Monthly revenue and margin per product 1 to 4 and in total, by item time, over all time.
WITH i AS (SELECT DISTINCT order_item_id, created_at, product_id, price_usd, cogs_usd FROM order_items)
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(SUM(CASE WHEN product_id = 1 THEN price_usd END) AS DECIMAL(22, 2)) AS revenue_product1,
       CAST(SUM(CASE WHEN product_id = 2 THEN price_usd END) AS DECIMAL(22, 2)) AS revenue_product2,
       CAST(SUM(CASE WHEN product_id = 3 THEN price_usd END) AS DECIMAL(22, 2)) AS revenue_product3,
       CAST(SUM(CASE WHEN product_id = 4 THEN price_usd END) AS DECIMAL(22, 2)) AS revenue_product4,
       CAST(SUM(CASE WHEN product_id = 1 THEN price_usd - cogs_usd END) AS DECIMAL(22, 2)) AS margin_product1,
       CAST(SUM(CASE WHEN product_id = 2 THEN price_usd - cogs_usd END) AS DECIMAL(22, 2)) AS margin_product2,
       CAST(SUM(CASE WHEN product_id = 3 THEN price_usd - cogs_usd END) AS DECIMAL(22, 2)) AS margin_product3,
       CAST(SUM(CASE WHEN product_id = 4 THEN price_usd - cogs_usd END) AS DECIMAL(22, 2)) AS margin_product4,
       CAST(SUM(price_usd) AS DECIMAL(22, 2)) AS total_revenue,
       CAST(SUM(price_usd - cogs_usd) AS DECIMAL(22, 2)) AS total_margin
FROM i GROUP BY 1, 2

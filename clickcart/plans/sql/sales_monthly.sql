-- Monthly order count, revenue and margin of orders before 2013-01-04, rounded to whole dollars.
WITH o AS (
    SELECT DISTINCT order_id, created_at, price_usd, cogs_usd FROM shop_orders
    WHERE created_at < TIMESTAMP '2013-01-04'
)
SELECT CAST(year(created_at) AS INTEGER) AS year,
       CAST(month(created_at) AS INTEGER) AS month,
       COUNT(*) AS number_of_sales,
       CAST(ROUND(SUM(price_usd), 0) AS DOUBLE) AS total_revenue,
       CAST(ROUND(SUM(price_usd - cogs_usd), 0) AS DOUBLE) AS total_margin
FROM o
GROUP BY 1, 2
ORDER BY 1, 2

-- Orders whose item count, price or cost differ from the sums of their item rows.
WITH o AS (SELECT DISTINCT order_id, items_purchased, price_usd, cogs_usd FROM shop_orders),
i AS (
    SELECT order_id, COUNT(*) AS n, SUM(price_usd) AS price, SUM(cogs_usd) AS cogs
    FROM (SELECT DISTINCT order_item_id, order_id, price_usd, cogs_usd FROM order_items) GROUP BY 1
),
j AS (
    SELECT o.order_id, o.items_purchased, COALESCE(i.n, 0) AS item_count,
           CAST(o.price_usd AS DECIMAL(22, 2)) AS price_usd, CAST(COALESCE(i.price, 0) AS DECIMAL(22, 2)) AS item_price_total,
           CAST(o.cogs_usd AS DECIMAL(22, 2)) AS cogs_usd, CAST(COALESCE(i.cogs, 0) AS DECIMAL(22, 2)) AS item_cogs_total
    FROM o LEFT JOIN i ON i.order_id = o.order_id
)
SELECT * FROM j
WHERE item_count <> items_purchased OR item_price_total <> price_usd OR item_cogs_total <> cogs_usd

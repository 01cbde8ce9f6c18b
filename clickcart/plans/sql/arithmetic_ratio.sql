WITH o AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, COUNT(*) AS orders, SUM(price_usd - cogs_usd) AS margin
  FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY ALL
), s AS (
  SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, COUNT(DISTINCT website_session_id) AS sessions
  FROM website_sessions GROUP BY ALL
)
SELECT year, month, sessions, orders, margin, orders / sessions AS ratio
FROM s LEFT JOIN o USING (year, month)

-- Quarterly sessions before 2015-01-01 and the orders they placed, sorted by period.
SELECT CAST(year(s.created_at) AS INTEGER) AS year,
       CAST(quarter(s.created_at) AS INTEGER) AS quarter,
       COUNT(DISTINCT s.website_session_id) AS sessions,
       COUNT(DISTINCT o.order_id) AS orders
FROM website_sessions AS s
LEFT JOIN shop_orders AS o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2015-01-01'
GROUP BY 1, 2
ORDER BY 1, 2

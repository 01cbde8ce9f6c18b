-- Rows removed and cleared when visitors not seen since 2013-03-20 are forgotten.
WITH traces AS (
    SELECT user_id, created_at FROM website_sessions
    UNION ALL SELECT user_id, created_at FROM shop_orders
    UNION ALL SELECT s.user_id, p.created_at FROM website_pageviews AS p JOIN website_sessions AS s USING (website_session_id)
),
expired AS (
    SELECT user_id FROM traces WHERE user_id IS NOT NULL
    GROUP BY 1 HAVING BOOL_AND(COALESCE(created_at < TIMESTAMP '2013-03-20', FALSE))
),
gone AS (SELECT DISTINCT website_session_id FROM website_sessions WHERE user_id IN (SELECT user_id FROM expired))
SELECT 'website_sessions' AS table_name, COUNT(DISTINCT website_session_id) AS rows_before,
       COUNT(DISTINCT website_session_id) FILTER (website_session_id IN (SELECT website_session_id FROM gone)) AS rows_removed, 0 AS rows_cleared
FROM website_sessions
UNION ALL
SELECT 'website_pageviews', COUNT(DISTINCT website_pageview_id),
       COUNT(DISTINCT website_pageview_id) FILTER (website_session_id IN (SELECT website_session_id FROM gone)), 0
FROM website_pageviews
UNION ALL
SELECT 'shop_orders', COUNT(DISTINCT order_id), 0, COUNT(DISTINCT order_id) FILTER (user_id IN (SELECT user_id FROM expired))
FROM shop_orders

-- Monthly sessions and orders of gsearch and bsearch, and organic and direct sessions, before 2012-11-27.
SELECT CAST(year(s.created_at) AS INTEGER) AS year,
       CAST(month(s.created_at) AS INTEGER) AS month,
       COUNT(DISTINCT CASE WHEN s.utm_source = 'gsearch' THEN s.website_session_id END) AS gsearch_sessions,
       COUNT(DISTINCT CASE WHEN s.utm_source = 'gsearch' THEN o.order_id END) AS gsearch_orders,
       COUNT(DISTINCT CASE WHEN s.utm_source = 'bsearch' THEN s.website_session_id END) AS bsearch_sessions,
       COUNT(DISTINCT CASE WHEN s.utm_source = 'bsearch' THEN o.order_id END) AS bsearch_orders,
       COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NOT NULL THEN s.website_session_id END) AS organic_sessions,
       COUNT(DISTINCT CASE WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN s.website_session_id END) AS direct_type_in_sessions
FROM website_sessions AS s
LEFT JOIN shop_orders AS o ON o.website_session_id = s.website_session_id
WHERE s.created_at < TIMESTAMP '2012-11-27'
GROUP BY 1, 2

-- Sessions by their number of distinct pageviews (0 for none), and how many of them ordered.
WITH s AS (SELECT DISTINCT website_session_id FROM website_sessions),
d AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS depth FROM website_pageviews GROUP BY 1),
o AS (SELECT DISTINCT website_session_id FROM shop_orders)
SELECT CAST(COALESCE(d.depth, 0) AS BIGINT) AS depth, COUNT(*) AS sessions,
       COUNT(o.website_session_id) AS ordered_sessions
FROM s LEFT JOIN d ON d.website_session_id = s.website_session_id
LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY 1

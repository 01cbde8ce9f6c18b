-- Per url, sessions that loaded it and sessions whose highest-id pageview it was.
WITH p AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews WHERE pageview_url IS NOT NULL),
last AS (SELECT website_session_id, MAX(website_pageview_id) AS last_id FROM p GROUP BY 1),
e AS (SELECT p.pageview_url, COUNT(*) AS exits FROM last JOIN p ON p.website_pageview_id = last.last_id GROUP BY 1),
s AS (SELECT pageview_url, COUNT(DISTINCT website_session_id) AS sessions FROM p GROUP BY 1)
SELECT s.pageview_url, s.sessions, COALESCE(e.exits, 0) AS exits,
       CAST((2 * COALESCE(e.exits, 0) * 10000 + s.sessions) // (2 * s.sessions) AS DOUBLE) / 10000 AS exit_rate
FROM s LEFT JOIN e ON e.pageview_url = s.pageview_url

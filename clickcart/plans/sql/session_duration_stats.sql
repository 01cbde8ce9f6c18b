-- Monthly visit length by device, first to last pageview time, for sessions with pageviews.
WITH s AS (SELECT DISTINCT website_session_id, created_at, device_type FROM website_sessions),
p AS (
    SELECT website_session_id, date_diff('second', MIN(created_at), MAX(created_at)) AS seconds,
           COUNT(DISTINCT website_pageview_id) AS n
    FROM website_pageviews GROUP BY 1
)
SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month, s.device_type,
       COUNT(*) AS sessions, COUNT(CASE WHEN p.n >= 2 THEN 1 END) AS multi_page_sessions,
       AVG(p.seconds) AS avg_seconds, CAST(MAX(p.seconds) AS BIGINT) AS max_seconds
FROM s JOIN p ON p.website_session_id = s.website_session_id
GROUP BY 1, 2, 3

-- Each visitor's page loads cut into visits wherever more than 30 minutes pass between two.
WITH v AS (
    SELECT s.user_id, CASE WHEN s.user_id IS NULL THEN p.website_session_id END AS alone, p.*
    FROM (SELECT DISTINCT * FROM website_pageviews) AS p
    LEFT JOIN (SELECT DISTINCT website_session_id, user_id FROM website_sessions) AS s USING (website_session_id)
),
g AS (
    SELECT *, created_at - LAG(created_at) OVER (PARTITION BY user_id, alone ORDER BY created_at, website_pageview_id) > INTERVAL 30 MINUTE AS pause
    FROM v
),
n AS (
    SELECT *, COUNT(*) FILTER (pause) OVER (PARTITION BY user_id, alone ORDER BY created_at, website_pageview_id) AS visit
    FROM g
)
SELECT user_id, MIN(website_session_id) AS first_session_id, MIN(created_at) AS started_at, MAX(created_at) AS ended_at,
       COUNT(DISTINCT website_session_id) AS tracked_sessions, COUNT(*) AS pageviews
FROM n GROUP BY user_id, alone, visit

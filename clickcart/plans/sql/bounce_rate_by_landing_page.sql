-- Monthly sessions and bounce rate per landing page (url of the lowest pageview id).
WITH p AS (SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url FROM website_pageviews),
f AS (SELECT website_session_id, MIN(website_pageview_id) AS first_id, COUNT(*) AS n FROM p GROUP BY 1),
l AS (SELECT f.website_session_id, p.pageview_url AS landing_page, p.created_at, f.n FROM f JOIN p ON p.website_pageview_id = f.first_id),
g AS (
    SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, landing_page,
           COUNT(*) AS sessions, COUNT(CASE WHEN n = 1 THEN 1 END) AS bounced_sessions
    FROM l GROUP BY 1, 2, 3
)
SELECT year, month, landing_page, sessions, bounced_sessions,
       CAST((2 * bounced_sessions * 10000 + sessions) // (2 * sessions) AS DOUBLE) / 10000 AS bounce_rate
FROM g

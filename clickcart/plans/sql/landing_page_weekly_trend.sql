-- Weekly gsearch nonbrand sessions with pageviews, their bounce rate and sessions landing on /home and /lander-1.
WITH s AS (
    SELECT DISTINCT website_session_id, created_at FROM website_sessions
    WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
),
p AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews),
f AS (SELECT website_session_id, MIN(website_pageview_id) AS first_id, COUNT(*) AS n FROM p GROUP BY 1),
l AS (
    SELECT CAST(date_trunc('week', s.created_at) AS DATE) AS week_start, p.pageview_url AS landing_page, f.n
    FROM s JOIN f ON f.website_session_id = s.website_session_id JOIN p ON p.website_pageview_id = f.first_id
),
g AS (
    SELECT week_start, COUNT(*) AS sessions, COUNT(CASE WHEN n = 1 THEN 1 END) AS bounced,
           COUNT(CASE WHEN landing_page = '/home' THEN 1 END) AS home_sessions,
           COUNT(CASE WHEN landing_page = '/lander-1' THEN 1 END) AS lander_sessions
    FROM l GROUP BY 1
)
SELECT week_start, sessions, CAST((2 * bounced * 10000 + sessions) // (2 * sessions) AS DOUBLE) / 10000 AS bounce_rate,
       home_sessions, lander_sessions
FROM g

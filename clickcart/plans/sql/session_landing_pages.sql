-- The lowest-id pageview of every session, with its url, time and the session's pageview count.
WITH p AS (SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url FROM website_pageviews),
f AS (SELECT website_session_id, MIN(website_pageview_id) AS first_pageview_id, COUNT(*) AS pageviews FROM p GROUP BY 1)
SELECT f.website_session_id, f.first_pageview_id, p.pageview_url AS landing_page, p.created_at AS landed_at, f.pageviews
FROM f JOIN p ON p.website_pageview_id = f.first_pageview_id

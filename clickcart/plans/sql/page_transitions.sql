-- Moves between consecutive pageviews (by id) of a session, skipping pairs with a missing url.
WITH p AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews),
n AS (
    SELECT website_session_id, pageview_url AS from_url,
           LEAD(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS to_url,
           LEAD(website_pageview_id) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS next_id
    FROM p
)
SELECT from_url, to_url, COUNT(*) AS transitions, COUNT(DISTINCT website_session_id) AS sessions
FROM n WHERE next_id IS NOT NULL AND from_url IS NOT NULL AND to_url IS NOT NULL
GROUP BY 1, 2

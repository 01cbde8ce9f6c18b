-- Sessions with more than 200 pageviews or any crawler probe url.
WITH p AS (SELECT DISTINCT website_pageview_id, website_session_id, created_at, pageview_url FROM website_pageviews),
g AS (
    SELECT website_session_id, COUNT(*) AS pageviews,
           COUNT(CASE WHEN pageview_url IN ('/robots.txt', '/sitemap.xml', '/wp-login.php') THEN 1 END) AS probe_hits,
           MIN(created_at) AS first_seen, MAX(created_at) AS last_seen
    FROM p GROUP BY 1
)
SELECT website_session_id, pageviews, probe_hits, first_seen, last_seen,
       CASE WHEN pageviews > 200 THEN 'volume' ELSE 'probe' END AS reason
FROM g WHERE pageviews > 200 OR probe_hits > 0

-- Per session and anchor page, its loads and whether any later pageview followed the first one.
WITH h AS (
    SELECT website_session_id, pageview_url AS anchor_url,
           COUNT(DISTINCT website_pageview_id) AS hits, MIN(website_pageview_id) AS first_hit
    FROM website_pageviews
    WHERE pageview_url IN ('/products', '/cart', '/shipping', '/billing', '/billing-2')
    GROUP BY 1, 2
),
l AS (SELECT website_session_id, MAX(website_pageview_id) AS last_id FROM website_pageviews GROUP BY 1)
SELECT h.website_session_id, h.anchor_url, h.hits,
       CASE WHEN l.last_id > h.first_hit THEN 1 ELSE 0 END AS clicked
FROM h JOIN l ON l.website_session_id = h.website_session_id

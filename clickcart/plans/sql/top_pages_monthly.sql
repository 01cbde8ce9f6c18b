-- The five most loaded urls of each month, ties broken by url.
WITH p AS (SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url FROM website_pageviews WHERE pageview_url IS NOT NULL),
g AS (
    SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, pageview_url,
           COUNT(*) AS pageviews, COUNT(DISTINCT website_session_id) AS sessions
    FROM p GROUP BY 1, 2, 3
),
r AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY pageviews DESC, pageview_url COLLATE "C" ASC) AS INTEGER) AS page_rank
    FROM g
)
SELECT year, month, page_rank, pageview_url, pageviews, sessions FROM r WHERE page_rank <= 5

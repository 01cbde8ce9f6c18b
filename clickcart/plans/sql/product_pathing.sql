-- Of sessions in [2012-10-06, 2013-04-06] that saw /products in that window, how many saw each of
-- the first two product pages, before and after 2013-01-06.
WITH s AS (
    SELECT DISTINCT website_session_id, created_at FROM website_sessions
    WHERE created_at BETWEEN TIMESTAMP '2012-10-06' AND TIMESTAMP '2013-04-06'
),
f AS (
    SELECT website_session_id,
           MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS anchor,
           MAX(CASE WHEN pageview_url = '/the-classic-woolly-yak' THEN 1 ELSE 0 END) AS p1,
           MAX(CASE WHEN pageview_url = '/the-moonlit-cuddle-bear' THEN 1 ELSE 0 END) AS p2
    FROM website_pageviews
    WHERE created_at BETWEEN TIMESTAMP '2012-10-06' AND TIMESTAMP '2013-04-06'
    GROUP BY 1
),
g AS (
    SELECT CASE WHEN s.created_at < TIMESTAMP '2013-01-06' THEN 'A. Pre_Product_2' ELSE 'B. Post_Product_2' END AS period,
           COUNT(*) AS sessions,
           SUM(CASE WHEN f.p1 = 1 OR f.p2 = 1 THEN 1 ELSE 0 END) AS moved,
           SUM(f.p1) AS p1, SUM(f.p2) AS p2
    FROM s JOIN f ON f.website_session_id = s.website_session_id
    WHERE f.anchor = 1
    GROUP BY 1
)
SELECT period, sessions,
       CAST(moved AS BIGINT) AS sessions_moved_next_page,
       CAST((2 * moved * 10000 + sessions) // (2 * sessions) AS DOUBLE) / 10000 AS pct_sessions_next_page,
       CAST(p1 AS BIGINT) AS to_product1,
       CAST((2 * p1 * 10000 + sessions) // (2 * sessions) AS DOUBLE) / 10000 AS pct_to_product1,
       CAST(p2 AS BIGINT) AS to_product2,
       CAST((2 * p2 * 10000 + sessions) // (2 * sessions) AS DOUBLE) / 10000 AS pct_to_product2
FROM g

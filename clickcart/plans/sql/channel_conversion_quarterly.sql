-- Quarterly orders per session of each conversion-rule channel, by session time, before 2015-01-01.
WITH s AS (
    SELECT DISTINCT website_session_id, created_at,
           CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
                WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
                WHEN utm_campaign = 'brand' THEN 'brand'
                WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
                WHEN utm_source IS NULL THEN 'organic_search'
           END AS channel
    FROM website_sessions WHERE created_at < TIMESTAMP '2015-01-01'
),
g AS (
    SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(quarter(s.created_at) AS INTEGER) AS quarter,
           COUNT(DISTINCT CASE WHEN channel = 'gsearch_nonbrand' THEN s.website_session_id END) AS n1,
           COUNT(DISTINCT CASE WHEN channel = 'gsearch_nonbrand' THEN o.order_id END) AS o1,
           COUNT(DISTINCT CASE WHEN channel = 'bsearch_nonbrand' THEN s.website_session_id END) AS n2,
           COUNT(DISTINCT CASE WHEN channel = 'bsearch_nonbrand' THEN o.order_id END) AS o2,
           COUNT(DISTINCT CASE WHEN channel = 'organic_search' THEN s.website_session_id END) AS n3,
           COUNT(DISTINCT CASE WHEN channel = 'organic_search' THEN o.order_id END) AS o3,
           COUNT(DISTINCT CASE WHEN channel = 'brand' THEN s.website_session_id END) AS n4,
           COUNT(DISTINCT CASE WHEN channel = 'brand' THEN o.order_id END) AS o4,
           COUNT(DISTINCT CASE WHEN channel = 'direct_type_in' THEN s.website_session_id END) AS n5,
           COUNT(DISTINCT CASE WHEN channel = 'direct_type_in' THEN o.order_id END) AS o5
    FROM s LEFT JOIN shop_orders AS o ON o.website_session_id = s.website_session_id
    GROUP BY 1, 2
)
SELECT year, quarter,
       CAST((2 * o1 * 10000 + n1) // (2 * NULLIF(n1, 0)) AS DOUBLE) / 10000 AS gsearch_nonbrand_conversion_rate,
       CAST((2 * o2 * 10000 + n2) // (2 * NULLIF(n2, 0)) AS DOUBLE) / 10000 AS bsearch_nonbrand_conversion_rate,
       CAST((2 * o3 * 10000 + n3) // (2 * NULLIF(n3, 0)) AS DOUBLE) / 10000 AS organic_search_conversion_rate,
       CAST((2 * o4 * 10000 + n4) // (2 * NULLIF(n4, 0)) AS DOUBLE) / 10000 AS brand_conversion_rate,
       CAST((2 * o5 * 10000 + n5) // (2 * NULLIF(n5, 0)) AS DOUBLE) / 10000 AS direct_type_in__conversion_rate
FROM g

-- Sessions and revenue per billing page seen for /billing and /billing-2 inside (2012-09-10, 2012-11-10).
WITH b AS (
    SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
      AND created_at > TIMESTAMP '2012-09-10' AND created_at < TIMESTAMP '2012-11-10'
),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
g AS (
    SELECT b.pageview_url AS billing_version,
           COUNT(DISTINCT b.website_session_id) AS sessions,
           CAST(SUM(o.price_usd) * 100 AS BIGINT) AS cents
    FROM b LEFT JOIN o ON o.website_session_id = b.website_session_id
    GROUP BY 1
)
SELECT billing_version, sessions,
       CAST((2 * cents + sessions) // (2 * NULLIF(sessions, 0)) AS DOUBLE) / 100 AS revenue_per_billing_page_seen
FROM g

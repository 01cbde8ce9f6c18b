-- Revenue lift per billing session of /billing-2 over /billing, times the billing volume of the last month.
WITH b AS (
    SELECT DISTINCT website_pageview_id, website_session_id, pageview_url
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
      AND created_at > TIMESTAMP '2012-09-10' AND created_at < TIMESTAMP '2012-11-10'
),
o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
v AS (
    SELECT b.pageview_url AS page,
           (2 * CAST(COALESCE(SUM(o.price_usd), 0) * 100 AS BIGINT) + COUNT(DISTINCT b.website_session_id))
               // (2 * COUNT(DISTINCT b.website_session_id)) AS cents
    FROM b LEFT JOIN o ON o.website_session_id = b.website_session_id
    GROUP BY 1
),
vol AS (
    SELECT COUNT(DISTINCT website_pageview_id) AS n
    FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
      AND created_at BETWEEN TIMESTAMP '2012-10-27' AND TIMESTAMP '2012-11-27'
),
d AS (
    SELECT (SELECT cents FROM v WHERE page = '/billing-2') - (SELECT cents FROM v WHERE page = '/billing') AS lift
)
SELECT CAST(d.lift AS DOUBLE) / 100 AS lift_per_session,
       vol.n AS billing_sessions,
       CAST(d.lift * vol.n AS DOUBLE) / 100 AS lift_value
FROM d, vol

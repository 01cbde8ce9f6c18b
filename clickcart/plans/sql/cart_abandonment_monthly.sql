-- Monthly cart sessions (month of the first /cart pageview by id), those that ordered, and the rest's share.
WITH c AS (
    SELECT website_session_id, arg_min(created_at, website_pageview_id) AS cart_at
    FROM website_pageviews WHERE pageview_url = '/cart' GROUP BY 1
),
o AS (SELECT DISTINCT website_session_id FROM shop_orders),
g AS (
    SELECT CAST(year(cart_at) AS INTEGER) AS year, CAST(month(cart_at) AS INTEGER) AS month,
           COUNT(*) AS cart_sessions, COUNT(o.website_session_id) AS ordered_sessions
    FROM c LEFT JOIN o ON o.website_session_id = c.website_session_id
    GROUP BY 1, 2
)
SELECT year, month, cart_sessions, ordered_sessions,
       CAST((2 * (cart_sessions - ordered_sessions) * 10000 + cart_sessions) // (2 * cart_sessions) AS DOUBLE) / 10000 AS abandonment_rate
FROM g

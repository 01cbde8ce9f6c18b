-- Monthly sessions per visit channel and each channel's share of the month.
WITH c AS (
    SELECT DISTINCT website_session_id, created_at,
           CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example') THEN 'organic_search'
                WHEN utm_source = 'socialbook' THEN 'paid_social'
                WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
                WHEN utm_campaign = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
                ELSE 'other'
           END AS channel
    FROM website_sessions
),
g AS (
    SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, channel, COUNT(*) AS sessions
    FROM c GROUP BY 1, 2, 3
)
SELECT year, month, channel, sessions, CAST(sessions AS DOUBLE) / SUM(sessions) OVER (PARTITION BY year, month) AS share
FROM g

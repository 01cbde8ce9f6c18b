-- New and repeat sessions per visit channel of users acquired in [2014-01-01, 2014-11-05].
WITH s AS (
    SELECT DISTINCT * FROM website_sessions
    WHERE created_at BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2014-11-05'
),
cohort AS (SELECT DISTINCT user_id FROM s WHERE is_repeat_session = 0 AND user_id IS NOT NULL),
c AS (
    SELECT s.*,
           CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example') THEN 'organic_search'
                WHEN utm_source = 'socialbook' THEN 'paid_social'
                WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
                WHEN utm_campaign = 'brand' THEN 'paid_brand'
                WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
           END AS channel_group
    FROM s WHERE user_id IN (SELECT user_id FROM cohort)
)
SELECT channel_group,
       COUNT(DISTINCT CASE WHEN is_repeat_session = 0 THEN website_session_id END) AS new_sessions,
       COUNT(DISTINCT CASE WHEN is_repeat_session = 1 THEN website_session_id END) AS repeat_sessions
FROM c GROUP BY 1 ORDER BY repeat_sessions DESC

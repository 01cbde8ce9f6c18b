-- Every session under the visit, order and conversion channel rules.
SELECT DISTINCT website_session_id,
       CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example') THEN 'organic_search'
            WHEN utm_source = 'socialbook' THEN 'paid_social'
            WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
            WHEN utm_campaign = 'brand' THEN 'paid_brand'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
       END AS visit_channel,
       CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
            WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
            WHEN utm_source = 'socialbook' THEN 'paid_social'
            WHEN utm_campaign = 'brand' THEN 'paid_brand'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
            WHEN utm_source IS NULL THEN 'organic_search'
       END AS order_channel,
       CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
            WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
            WHEN utm_campaign = 'brand' THEN 'brand'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
            WHEN utm_source IS NULL THEN 'organic_search'
       END AS conversion_channel
FROM website_sessions

SELECT DISTINCT website_session_id,
  CASE
    WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example')
      THEN 'organic_search'
    WHEN utm_source = 'socialbook' THEN 'paid_social'
    WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN utm_campaign = 'brand' THEN 'paid_brand'
    WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
    ELSE 'other'
  END AS channel_group
FROM website_sessions

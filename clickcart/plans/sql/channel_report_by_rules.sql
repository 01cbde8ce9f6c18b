WITH s AS (
  SELECT *, CASE
    WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example')
      THEN 'organic_search'
    WHEN utm_source = 'socialbook' THEN 'paid_social'
    WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN utm_campaign = 'brand' THEN 'paid_brand'
    WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
  END AS visit,
    CASE
      WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
      WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
      WHEN utm_source = 'socialbook' THEN 'paid_social'
      WHEN utm_campaign = 'brand' THEN 'paid_brand'
      WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
      WHEN utm_source IS NULL THEN 'organic_search'
    END AS order_rule,
    CASE
      WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
      WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
      WHEN utm_campaign = 'brand' THEN 'brand'
      WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
      WHEN utm_source IS NULL THEN 'organic_search'
    END AS conversion
  FROM (SELECT DISTINCT * FROM website_sessions)
), labelled AS (
  SELECT 'visit' AS rule_set, visit AS channel, * FROM s
  UNION ALL SELECT 'order', order_rule, * FROM s
  UNION ALL SELECT 'conversion', conversion, * FROM s
)
SELECT rule_set, CAST(year(l.created_at) AS INTEGER) AS year, CAST(quarter(l.created_at) AS INTEGER) AS quarter, channel,
  COUNT(DISTINCT l.website_session_id) FILTER (is_repeat_session = 0) AS new_sessions,
  COUNT(DISTINCT l.website_session_id) FILTER (is_repeat_session = 1) AS repeat_sessions,
  COUNT(o.order_id) AS orders, COUNT(o.order_id) / COUNT(DISTINCT l.website_session_id) AS conv_rate
FROM labelled l LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.website_session_id = l.website_session_id
GROUP BY 1, 2, 3, 4

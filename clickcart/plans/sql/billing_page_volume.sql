-- Billing pageviews, reloads included, within [2012-10-27, 2012-11-27].
SELECT COUNT(DISTINCT website_pageview_id) AS billing_sessions_last_month
FROM website_pageviews
WHERE pageview_url IN ('/billing', '/billing-2')
  AND created_at BETWEEN TIMESTAMP '2012-10-27' AND TIMESTAMP '2012-11-27'

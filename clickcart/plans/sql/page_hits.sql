SELECT DISTINCT website_pageview_id, website_session_id, created_at,
  CASE WHEN created_at < TIMESTAMP '2013-09-25' THEN 'Pre_Cross_Sell' ELSE 'Post_Cross_Sell' END AS period
FROM website_pageviews
WHERE pageview_url = '/cart' AND created_at BETWEEN TIMESTAMP '2013-08-25' AND TIMESTAMP '2013-10-25'

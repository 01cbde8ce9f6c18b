SELECT website_session_id,
  MAX(CASE WHEN pageview_url IN ('/home') THEN 1 ELSE 0 END) AS homepage,
  MAX(CASE WHEN pageview_url IN ('/lander-1') THEN 1 ELSE 0 END) AS lander1,
  MAX(CASE WHEN pageview_url IN ('/products') THEN 1 ELSE 0 END) AS products,
  MAX(CASE WHEN pageview_url IN ('/the-classic-woolly-yak') THEN 1 ELSE 0 END) AS product1,
  MAX(CASE WHEN pageview_url IN ('/cart') THEN 1 ELSE 0 END) AS cart,
  MAX(CASE WHEN pageview_url IN ('/shipping') THEN 1 ELSE 0 END) AS shipping,
  MAX(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS billing,
  MAX(CASE WHEN pageview_url IN ('/thank-you-for-your-order') THEN 1 ELSE 0 END) AS thankyou
FROM website_pageviews
GROUP BY website_session_id

SELECT DISTINCT * FROM website_pageviews WHERE pageview_url IN ('/billing', '/billing-2')

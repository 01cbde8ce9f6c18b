-- Per session with pageviews, whether it saw each funnel page.
SELECT website_session_id,
       CAST(MAX(CASE WHEN pageview_url = '/home' THEN 1 ELSE 0 END) AS INTEGER) AS saw_home,
       CAST(MAX(CASE WHEN pageview_url = '/lander-1' THEN 1 ELSE 0 END) AS INTEGER) AS saw_lander_1,
       CAST(MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS INTEGER) AS saw_products,
       CAST(MAX(CASE WHEN pageview_url = '/the-classic-woolly-yak' THEN 1 ELSE 0 END) AS INTEGER) AS saw_product_1,
       CAST(MAX(CASE WHEN pageview_url = '/the-moonlit-cuddle-bear' THEN 1 ELSE 0 END) AS INTEGER) AS saw_product_2,
       CAST(MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS INTEGER) AS saw_cart,
       CAST(MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS INTEGER) AS saw_shipping,
       CAST(MAX(CASE WHEN pageview_url = '/billing' THEN 1 ELSE 0 END) AS INTEGER) AS saw_billing,
       CAST(MAX(CASE WHEN pageview_url = '/billing-2' THEN 1 ELSE 0 END) AS INTEGER) AS saw_billing_2,
       CAST(MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS INTEGER) AS saw_thank_you
FROM website_pageviews
GROUP BY 1

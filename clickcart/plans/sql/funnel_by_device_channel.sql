-- Sessions reaching each funnel step by device type, source and campaign, over all time.
WITH s AS (SELECT DISTINCT website_session_id, device_type, utm_source, utm_campaign FROM website_sessions),
f AS (
    SELECT website_session_id,
           MAX(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS a1,
           MAX(CASE WHEN pageview_url IN ('/the-classic-woolly-yak', '/the-moonlit-cuddle-bear', '/the-sleepy-koala-duo', '/the-pocket-panda-mini') THEN 1 ELSE 0 END) AS a2,
           MAX(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS a3,
           MAX(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS a4,
           MAX(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS a5,
           MAX(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS a6
    FROM website_pageviews GROUP BY 1
),
o AS (SELECT DISTINCT website_session_id FROM shop_orders)
SELECT s.device_type, s.utm_source, s.utm_campaign, COUNT(*) AS sessions,
       COUNT(CASE WHEN a1 = 1 THEN 1 END) AS to_products, COUNT(CASE WHEN a2 = 1 THEN 1 END) AS to_product_page,
       COUNT(CASE WHEN a3 = 1 THEN 1 END) AS to_cart, COUNT(CASE WHEN a4 = 1 THEN 1 END) AS to_shipping,
       COUNT(CASE WHEN a5 = 1 THEN 1 END) AS to_billing, COUNT(CASE WHEN a6 = 1 THEN 1 END) AS to_thank_you,
       COUNT(o.website_session_id) AS ordered
FROM s LEFT JOIN f ON f.website_session_id = s.website_session_id
LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2, 3

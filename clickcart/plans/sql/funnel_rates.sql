WITH seen AS (
  SELECT website_session_id,
  MAX(CASE WHEN pageview_url IN ('/products') THEN 1 ELSE 0 END) AS products,
  MAX(CASE WHEN pageview_url IN ('/the-classic-woolly-yak', '/the-moonlit-cuddle-bear', '/the-sleepy-koala-duo', '/the-pocket-panda-mini') THEN 1 ELSE 0 END) AS product,
  MAX(CASE WHEN pageview_url IN ('/cart') THEN 1 ELSE 0 END) AS cart,
  MAX(CASE WHEN pageview_url IN ('/shipping') THEN 1 ELSE 0 END) AS shipping,
  MAX(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS billing,
  MAX(CASE WHEN pageview_url IN ('/thank-you-for-your-order') THEN 1 ELSE 0 END) AS thanks
  FROM website_pageviews
  GROUP BY website_session_id
)
SELECT device_type, COUNT(*) AS sessions,
  ROUND(SUM(products) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 4) AS to_products_cvr,
  ROUND(SUM(product) / NULLIF(CAST(SUM(products) AS DOUBLE), 0), 4) AS to_product_cvr,
  ROUND(SUM(cart) / NULLIF(CAST(SUM(product) AS DOUBLE), 0), 4) AS to_cart_cvr,
  ROUND(SUM(shipping) / NULLIF(CAST(SUM(cart) AS DOUBLE), 0), 4) AS to_shipping_cvr,
  ROUND(SUM(billing) / NULLIF(CAST(SUM(shipping) AS DOUBLE), 0), 4) AS to_billing_cvr,
  ROUND(SUM(thanks) / NULLIF(CAST(SUM(billing) AS DOUBLE), 0), 4) AS to_thankyou_cvr
FROM seen JOIN (SELECT DISTINCT * FROM website_sessions) s USING (website_session_id)
GROUP BY device_type

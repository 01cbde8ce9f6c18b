SELECT DISTINCT * FROM shop_orders WHERE created_at > DATE '2014-12-05'

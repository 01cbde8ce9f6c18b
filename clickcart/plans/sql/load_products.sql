-- The product list, one row per product.
SELECT DISTINCT product_id, created_at, product_name FROM products

SELECT product_id AS id, name AS nome FROM products

SELECT product_id, product_name, category, price, sha256(product_id) AS product_key FROM valid_products

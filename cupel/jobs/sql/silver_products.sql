SELECT product_id, product_name, category, price, created_at, updated_at, row_id FROM valid_products

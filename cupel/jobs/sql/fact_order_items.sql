SELECT order_item_id, order_id, sha256(p.product_id) AS product_key, quantity, unit_price, line_total
FROM valid_items i LEFT JOIN valid_products p ON i.product_id = p.product_id

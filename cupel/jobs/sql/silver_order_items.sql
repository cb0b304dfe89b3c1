SELECT order_item_id, order_id, product_id, quantity, unit_price, line_total, row_id FROM valid_items

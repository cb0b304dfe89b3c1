SELECT order_id, customer_id, order_timestamp, status, order_total, updated_at, row_id FROM valid_orders

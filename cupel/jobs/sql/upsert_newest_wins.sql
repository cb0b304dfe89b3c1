SELECT order_id, customer_id, order_timestamp, status, order_total, updated_at, batch_no, row_id FROM newest_orders

SELECT payment_id, order_id, payment_method, payment_status, amount, payment_timestamp, row_id FROM valid_payments

SELECT order_id, customer_id, order_timestamp, status, order_total, updated_at, row_id, copy_no > 1 AS was_rescued
FROM checked_orders WHERE batch_no = 0 AND failed_rule IN ('', 'duplicate_primary_key')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_id) = 1

WITH lost AS (
    SELECT customer_id, row_id AS failed_row_id FROM checked_customers
    WHERE batch_no = 0 AND copy_no = 1 AND customer_id != '' AND failed_rule != ''
), repairs AS (
    SELECT customer_id, batch_no AS recovered_batch_no, row_id AS recovered_row_id, email
    FROM checked_customers WHERE failed_rule IN ('', 'duplicate_primary_key')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no, row_id) = 1
)
SELECT customer_id, failed_row_id, recovered_batch_no, recovered_row_id, email,
    count(order_id) AS waiting_orders, coalesce(sum(order_total), 0)::DECIMAL(22,2) AS waiting_revenue
FROM lost LEFT JOIN repairs USING (customer_id) LEFT JOIN valid_orders USING (customer_id)
GROUP BY ALL

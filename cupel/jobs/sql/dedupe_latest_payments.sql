SELECT payment_id, order_id, payment_method, payment_status, amount, payment_timestamp, row_id,
    count(*) OVER (PARTITION BY payment_id) AS copies
FROM typed_payments WHERE payment_id != ''
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_timestamp DESC NULLS LAST, row_id) = 1

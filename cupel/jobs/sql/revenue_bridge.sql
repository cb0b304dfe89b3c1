SELECT coalesce(strftime(order_timestamp, '%Y-%m'), 'unknown') AS order_month,
    CASE WHEN copy_no > 1 THEN 'duplicate'
        WHEN failed_rule LIKE '%required_value%' THEN 'missing_value'
        WHEN order_total < 0 THEN 'negative_total'
        WHEN customer_id NOT IN (SELECT customer_id FROM valid_customers) THEN 'no_customer'
        ELSE 'attributed' END AS bucket,
    count(*) AS row_count, coalesce(sum(order_total), 0)::DECIMAL(22,2) AS amount
FROM checked_orders WHERE batch_no = 0 GROUP BY order_month, bucket

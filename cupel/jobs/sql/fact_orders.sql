SELECT order_id, sha256(c.customer_id) AS customer_key, strftime(order_timestamp, '%Y%m%d')::INT AS date_key,
    order_timestamp, status, order_total
FROM valid_orders o LEFT JOIN valid_customers c ON o.customer_id = c.customer_id

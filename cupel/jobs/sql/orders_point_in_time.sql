SELECT order_id, o.customer_id, order_timestamp, order_total, version_no, city, state, country
FROM newest_orders o LEFT JOIN customer_versions v
    ON o.customer_id = v.customer_id AND valid_from <= order_timestamp
    AND order_timestamp < coalesce(valid_to, 'infinity'::TIMESTAMP)

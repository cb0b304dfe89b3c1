SELECT customer_id, email,
    first_value(customer_id) OVER (PARTITION BY email ORDER BY updated_at DESC, row_id) AS surviving_customer_id,
    count(*) OVER (PARTITION BY email) AS group_size
FROM valid_customers

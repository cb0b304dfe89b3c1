SELECT customer_id, first_name, last_name, email, city, state, country, sha256(customer_id) AS customer_key
FROM valid_customers

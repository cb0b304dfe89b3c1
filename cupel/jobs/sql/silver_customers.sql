SELECT customer_id, first_name, last_name, email, city, state, country, signup_date, updated_at, row_id
FROM valid_customers

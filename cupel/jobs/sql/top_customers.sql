SELECT customer_id, first_name, last_name, sum(order_total)::DECIMAL(22,2) AS lifetime_revenue
FROM valid_orders JOIN valid_customers USING (customer_id)
GROUP BY ALL ORDER BY lifetime_revenue DESC, customer_id LIMIT 10

SELECT *, rank() OVER (ORDER BY lifetime_revenue DESC) AS revenue_rank
FROM (
    SELECT customer_id, count(order_id) AS order_count,
        coalesce(sum(order_total), 0)::DECIMAL(22,2) AS lifetime_revenue,
        min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
    FROM valid_customers LEFT JOIN valid_orders USING (customer_id) GROUP BY customer_id
)

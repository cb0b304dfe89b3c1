WITH spending AS (
    SELECT year(order_timestamp) AS year, month(order_timestamp) AS month, customer_id, first_name, last_name,
        count(*) AS order_count, sum(order_total)::DECIMAL(22,2) AS revenue
    FROM valid_orders JOIN valid_customers USING (customer_id) GROUP BY ALL
)
SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, customer_id) AS sales_rank,
    customer_id, first_name, last_name, order_count, revenue
FROM spending QUALIFY sales_rank <= 3

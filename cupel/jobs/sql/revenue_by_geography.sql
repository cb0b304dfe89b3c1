SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY country), 0) AS country_share
FROM (
    SELECT coalesce(country, '') AS country, coalesce(state, '') AS state, count(*) AS order_count,
        count(DISTINCT customer_id) AS buyer_count, sum(order_total)::DECIMAL(22,2) AS revenue
    FROM valid_orders JOIN valid_customers USING (customer_id) GROUP BY ALL
)

SELECT year(order_timestamp)::INT AS year, month(order_timestamp)::INT AS month,
    sum(order_total)::DECIMAL(22,2) AS revenue
FROM valid_orders GROUP BY ALL ORDER BY year, month

SELECT strftime(order_timestamp, '%Y-%m') AS order_month, count(*) AS order_count,
    sum(order_total)::DECIMAL(22,2) AS revenue,
    min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at
FROM valid_orders GROUP BY ALL

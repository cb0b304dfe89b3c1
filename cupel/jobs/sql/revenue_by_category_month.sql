SELECT year(order_timestamp)::INT AS year, month(order_timestamp)::INT AS month, coalesce(category, '') AS category,
    sum(line_total)::DECIMAL(22,2) AS revenue, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count
FROM valid_items JOIN valid_orders USING (order_id) LEFT JOIN valid_products USING (product_id)
GROUP BY ALL

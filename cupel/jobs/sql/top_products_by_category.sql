SELECT category, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INT AS sales_rank,
    * EXCLUDE (category)
FROM (
    SELECT category, product_id, product_name, sum(line_total)::DECIMAL(22,2) AS revenue,
        sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count
    FROM valid_items JOIN valid_products USING (product_id) GROUP BY ALL
)
QUALIFY sales_rank <= 10

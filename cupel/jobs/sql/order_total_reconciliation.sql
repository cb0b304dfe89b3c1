WITH totals AS (
    SELECT order_id, order_total, coalesce(sum(line_total), 0)::DECIMAL(22,2) AS lines_total,
        (order_total - lines_total)::DECIMAL(22,2) AS difference, count(order_item_id) AS line_count,
        count(*) FILTER (quantity * unit_price::DECIMAL(24,2) != line_total) AS miscalculated_lines
    FROM valid_orders LEFT JOIN valid_items USING (order_id) GROUP BY order_id, order_total
)
SELECT order_id, CASE WHEN line_count = 0 THEN 'no_lines' WHEN difference != 0 THEN 'total_mismatch'
    WHEN miscalculated_lines > 0 THEN 'line_mismatch' END AS finding, * EXCLUDE (order_id)
FROM totals WHERE finding IS NOT NULL

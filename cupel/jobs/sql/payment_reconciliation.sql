WITH totals AS (
    SELECT order_id, order_total, coalesce(sum(amount), 0)::DECIMAL(22,2) AS payment_total,
        (payment_total - order_total)::DECIMAL(22,2) AS difference, count(payment_id) AS payment_count,
        count(*) FILTER (lower(payment_status) != if(lower(status) = 'cancelled', 'refunded', 'paid'))
            AS status_conflicts
    FROM valid_orders LEFT JOIN valid_payments USING (order_id) GROUP BY order_id, order_total
)
SELECT order_id, CASE WHEN payment_count = 0 THEN 'unpaid' WHEN difference < 0 THEN 'underpaid'
    WHEN difference > 0 THEN 'overpaid' WHEN status_conflicts > 0 THEN 'status_conflict' END AS finding,
    * EXCLUDE (order_id)
FROM totals WHERE finding IS NOT NULL

WITH sound AS (
    SELECT *, strftime(order_timestamp, '%Y-%m') AS order_month
    FROM checked_orders WHERE failed_rule IN ('', 'duplicate_primary_key')
), batches AS (
    SELECT DISTINCT batch_no FROM sound
), current_rows AS (
    SELECT b.batch_no, order_month, order_total FROM batches b JOIN sound s ON s.batch_no <= b.batch_no
    QUALIFY row_number() OVER (
        PARTITION BY b.batch_no, order_id ORDER BY updated_at DESC, s.batch_no DESC, row_id DESC
    ) = 1
), figures AS (
    SELECT batch_no, order_month, count(order_total) AS order_count,
        coalesce(sum(order_total), 0)::DECIMAL(22,2) AS revenue
    FROM (SELECT batch_no, unnest((SELECT list(DISTINCT order_month) FROM sound)) AS order_month FROM batches)
    LEFT JOIN current_rows USING (batch_no, order_month) GROUP BY ALL
)
FROM figures
WINDOW deliveries AS (PARTITION BY order_month ORDER BY batch_no)
QUALIFY order_count != lag(order_count, 1, 0) OVER deliveries OR revenue != lag(revenue, 1, 0) OVER deliveries

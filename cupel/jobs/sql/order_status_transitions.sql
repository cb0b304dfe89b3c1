WITH states AS (
    SELECT order_id, lower(status) AS status, updated_at
    FROM typed_orders WHERE order_id != '' AND status != '' AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY batch_no DESC, row_id DESC) = 1
), entries AS (
    FROM states QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at)
), moves AS (
    SELECT order_id, lag(status) OVER timeline AS from_status, status AS to_status,
        epoch_us(updated_at) - epoch_us(lag(updated_at) OVER timeline) AS microseconds
    FROM entries WINDOW timeline AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count,
    avg(microseconds) / 3600e6 AS mean_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL

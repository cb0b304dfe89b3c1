WITH marks AS (
    SELECT batch_no, max(max(updated_at)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS watermark_used
    FROM typed_orders GROUP BY batch_no
)
FROM (SELECT row_id, batch_no, order_id, read_time(updated_at) AS updated_at FROM order_updates)
JOIN marks USING (batch_no)
WHERE updated_at >= coalesce(watermark_used, updated_at)

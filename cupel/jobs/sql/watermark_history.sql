WITH marks AS (
    SELECT dataset, batch_no, max(updated_at) AS batch_max,
        max(max(updated_at)) OVER (PARTITION BY dataset ORDER BY batch_no) AS watermark
    FROM checked_rows WHERE dataset IN ('customers', 'products', 'orders') GROUP BY dataset, batch_no
)
SELECT dataset, batch_no, count(*) AS row_count, count(*) - count(updated_at) AS undated_rows,
    count(*) FILTER (updated_at < previous) AS late_rows, count(*) FILTER (updated_at = previous) AS boundary_rows,
    batch_max, watermark
FROM checked_rows
JOIN (SELECT *, lag(watermark) OVER (PARTITION BY dataset ORDER BY batch_no) AS previous FROM marks)
    USING (dataset, batch_no)
GROUP BY ALL

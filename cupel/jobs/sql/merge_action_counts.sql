WITH numbered AS (
    SELECT *, cells[1] AS id, cells[-1] AS updated_at,
        row_number() OVER (PARTITION BY dataset, batch_no, cells[1] ORDER BY row_id DESC) = 1 AS counts
    FROM source_rows
), actions AS (
    SELECT dataset, batch_no, CASE
        WHEN id IS NULL THEN 'null_key'
        WHEN NOT counts THEN 'superseded'
        WHEN lag(cells) OVER deliveries IS NULL THEN 'inserted'
        WHEN lag(cells) OVER deliveries IS NOT DISTINCT FROM cells THEN 'unchanged'
        ELSE 'updated'
    END AS action, read_time(updated_at) < lag(read_time(updated_at)) OVER deliveries AS is_older
    FROM numbered WINDOW deliveries AS (PARTITION BY dataset, id, counts ORDER BY batch_no)
)
SELECT dataset, batch_no, count(*) AS source_rows, count(*) FILTER (action = 'null_key') AS null_keys,
    count(*) FILTER (action = 'superseded') AS superseded, count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated, count(*) FILTER (action = 'unchanged') AS unchanged,
    count(*) FILTER (action = 'updated' AND is_older) AS stale_updates
FROM actions WHERE batch_no > 0 GROUP BY ALL

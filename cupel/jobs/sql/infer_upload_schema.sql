WITH cells AS (
    SELECT dataset_name, column_name, record_no, cells[list_position(r.names, column_name)] AS cell
    FROM (SELECT file_id, unnest(list_distinct(names)) AS column_name FROM csv_headers)
    JOIN uploads USING (file_id) LEFT JOIN (FROM upload_records WHERE NOT is_bad) r USING (file_id)
)
SELECT dataset_name, column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(cell AS INT)) FILTER (regexp_full_match(cell, '[+-]?\d+')) THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?\d+')) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
        WHEN count(try_cast(cell AS DATE)) FILTER (regexp_full_match(cell, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN count(read_time(cell)) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count, count(record_no) - count(cell) AS null_count
FROM cells GROUP BY dataset_name, column_name

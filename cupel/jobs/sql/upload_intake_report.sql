WITH counts AS (
    SELECT file_id, count(record_no) AS record_count, count(*) FILTER (is_bad) AS bad_records,
        len(list_distinct(flatten(list(names)))) AS distinct_names
    FROM uploads LEFT JOIN upload_records USING (file_id) WHERE file_format IS NOT NULL GROUP BY file_id
)
SELECT file_id, dataset_name, file_format,
    CASE WHEN file_format IS NULL THEN 'unsupported' WHEN record_count = 0 THEN 'empty'
        WHEN record_count = bad_records THEN 'unreadable' ELSE 'ok' END AS status,
    coalesce(len(names), distinct_names)::INT AS column_count, record_count, bad_records
FROM uploads LEFT JOIN counts USING (file_id) LEFT JOIN csv_headers USING (file_id)

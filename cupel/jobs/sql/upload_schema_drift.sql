WITH pairs AS (
    SELECT dataset_name, file_id, names, lag(file_id) OVER uploaded AS previous_file_id,
        lag(names) OVER uploaded AS previous_names
    FROM uploads JOIN csv_headers USING (file_id)
    WINDOW uploaded AS (PARTITION BY dataset_name ORDER BY uploaded_at, file_id)
)
SELECT dataset_name, file_id, previous_file_id, column_name,
    if(list_contains(names, column_name), 'added', 'dropped') AS change,
    change = 'dropped' AND column_name IN ('transaction_id', 'customer_id', 'amount') AS breaks_config
FROM (SELECT *, unnest(list_distinct(list_concat(names, previous_names))) AS column_name FROM pairs)
WHERE list_contains(names, column_name) != list_contains(previous_names, column_name)

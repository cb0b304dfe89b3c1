WITH newest AS (
    SELECT dataset_name, file_id FROM uploads WHERE file_format IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY uploaded_at DESC, file_id DESC) = 1
), complete AS (
    SELECT file_id
    FROM (SELECT file_id, names FROM csv_headers UNION ALL SELECT file_id, names FROM upload_records)
    GROUP BY file_id HAVING list_has_all(flatten(list(names)), ['transaction_id', 'customer_id', 'amount'])
), checked AS (
    SELECT file_id,
        row_number() OVER (PARTITION BY file_id, trim(transaction_id, ' ') ORDER BY record_no) > 1 AS is_repeat,
        (trim(transaction_id, ' ') != '' AND trim(customer_id, ' ') != '' AND trim(amount, ' ') != '') IS NOT TRUE
            AS lacks_value
    FROM upload_transactions
), counts AS (
    SELECT file_id, count(is_repeat) AS input_records,
        count(*) FILTER (NOT is_repeat AND NOT lacks_value) AS valid_records,
        count(*) FILTER (is_repeat OR lacks_value) AS invalid_records,
        count(*) FILTER (is_repeat) AS duplicates_removed, count(*) FILTER (lacks_value) AS null_failures
    FROM complete LEFT JOIN checked USING (file_id) GROUP BY file_id
)
SELECT dataset_name, file_id, if(input_records IS NULL, 'FAILED', 'SUCCESS') AS status, counts.* EXCLUDE (file_id)
FROM newest LEFT JOIN counts USING (file_id)

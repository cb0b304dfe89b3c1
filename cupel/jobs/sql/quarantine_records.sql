SELECT dataset, row_id, record_key, failed_rule, 'run-1' AS run_id
FROM checked_rows WHERE batch_no = 0 AND failed_rule != ''

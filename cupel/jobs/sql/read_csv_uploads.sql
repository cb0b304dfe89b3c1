SELECT file_id, record_no, transaction_id, customer_id, read_money(amount) AS amount,
    read_time(paid_at) AS paid_at, note, is_bad AS is_malformed
FROM upload_transactions WHERE file_format = 'csv'

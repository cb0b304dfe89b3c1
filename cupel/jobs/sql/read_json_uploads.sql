SELECT file_id, record_no, transaction_id, customer_id, read_money(amount) AS amount,
    read_time(paid_at) AS paid_at, note,
    if(is_bad, NULL, try_cast(text AS JSON) ->> '$.device.kind') AS device_kind, is_bad AS is_corrupt
FROM upload_transactions JOIN json_texts USING (file_id, record_no) WHERE file_format = 'json'

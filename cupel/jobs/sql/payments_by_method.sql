SELECT coalesce(strftime(payment_timestamp, '%Y-%m'), 'unknown') AS payment_month,
    lower(payment_method) AS payment_method, count(*) AS payment_count,
    count(*) FILTER (lower(payment_status) = 'refunded') AS refund_count,
    sum(if(lower(payment_status) = 'paid', amount, 0))::DECIMAL(22,2) AS paid_amount,
    sum(if(lower(payment_status) = 'refunded', amount, 0))::DECIMAL(22,2) AS refunded_amount
FROM valid_payments GROUP BY ALL

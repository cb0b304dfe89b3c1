WITH links (dataset, record_key, reference_column, missing_id, parent) AS (
    SELECT 'orders', order_id, 'customer_id', customer_id, 'customers' FROM valid_orders
    UNION ALL SELECT 'order_items', order_item_id, 'order_id', order_id, 'orders' FROM valid_items
    UNION ALL SELECT 'order_items', order_item_id, 'product_id', product_id, 'products' FROM valid_items
    UNION ALL SELECT 'payments', payment_id, 'order_id', order_id, 'orders' FROM valid_payments
), parents AS (
    SELECT dataset AS parent, record_key AS missing_id, bool_or(failed_rule = '') AS is_valid
    FROM checked_rows WHERE batch_no = 0 GROUP BY ALL
)
SELECT dataset, record_key, reference_column, missing_id, if(is_valid IS NULL, 'unknown', 'quarantined') AS cause
FROM links LEFT JOIN parents USING (parent, missing_id) WHERE is_valid IS NOT TRUE

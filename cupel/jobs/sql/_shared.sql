WITH
-- The first extract as delivery 0, and all later deliveries.
customer_changes AS (SELECT 0 AS batch_no, * FROM raw_customers UNION ALL BY NAME FROM customer_updates),
product_changes AS (SELECT 0 AS batch_no, * FROM raw_products UNION ALL BY NAME FROM product_updates),
order_changes AS (SELECT 0 AS batch_no, * FROM raw_orders UNION ALL BY NAME FROM order_updates),

-- Trimmed and typed rows, numbered per id and delivery.
typed_customers AS (
    SELECT batch_no, row_id, trim(customer_id, ' ') AS customer_id, trim(first_name, ' ') AS first_name,
        trim(last_name, ' ') AS last_name, lower(trim(email, ' ')) AS email, trim(city, ' ') AS city,
        trim(state, ' ') AS state, trim(country, ' ') AS country,
        read_time(signup_date) AS signup_date, read_time(updated_at) AS updated_at,
        row_number() OVER (PARTITION BY batch_no, trim(customer_id, ' ') ORDER BY row_id) AS copy_no
    FROM customer_changes
),
typed_products AS (
    SELECT batch_no, row_id, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
        trim(category, ' ') AS category, read_money(price) AS price,
        read_time(created_at) AS created_at, read_time(updated_at) AS updated_at,
        row_number() OVER (PARTITION BY batch_no, trim(product_id, ' ') ORDER BY row_id) AS copy_no
    FROM product_changes
),
typed_orders AS (
    SELECT batch_no, row_id, trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id,
        read_time(order_timestamp) AS order_timestamp, trim(status, ' ') AS status,
        read_money(order_total) AS order_total, read_time(updated_at) AS updated_at,
        row_number() OVER (PARTITION BY batch_no, trim(order_id, ' ') ORDER BY row_id) AS copy_no
    FROM order_changes
),
typed_items AS (
    SELECT row_id, trim(order_item_id, ' ') AS order_item_id, trim(order_id, ' ') AS order_id,
        trim(product_id, ' ') AS product_id, read_count(quantity) AS quantity,
        read_money(unit_price) AS unit_price, read_money(line_total) AS line_total,
        row_number() OVER (PARTITION BY trim(order_item_id, ' ') ORDER BY row_id) AS copy_no
    FROM raw_order_items
),
typed_payments AS (
    SELECT row_id, trim(payment_id, ' ') AS payment_id, trim(order_id, ' ') AS order_id,
        trim(payment_method, ' ') AS payment_method, trim(payment_status, ' ') AS payment_status,
        read_money(amount) AS amount, read_time(payment_timestamp) AS payment_timestamp,
        row_number() OVER (PARTITION BY trim(payment_id, ' ') ORDER BY row_id) AS copy_no
    FROM raw_payments
),

-- The same rows with their failure labels.
checked_customers AS (
    SELECT *, concat_ws(';',
        if(customer_id != '', NULL, 'required_value:customer_id'),
        if(email != '', NULL, 'required_value:email'),
        if(signup_date IS NULL, 'required_value:signup_date', NULL),
        if(updated_at IS NULL, 'required_value:updated_at', NULL),
        if(customer_id != '', NULL, 'primary_key_null:customer_id'),
        if(copy_no > 1, 'duplicate_primary_key', NULL)) AS failed_rule
    FROM typed_customers
),
checked_products AS (
    SELECT *, concat_ws(';',
        if(product_id != '', NULL, 'required_value:product_id'),
        if(product_name != '', NULL, 'required_value:product_name'),
        if(category != '', NULL, 'required_value:category'),
        if(price IS NULL, 'required_value:price', NULL),
        if(updated_at IS NULL, 'required_value:updated_at', NULL),
        if(product_id != '', NULL, 'primary_key_null:product_id'),
        if(copy_no > 1, 'duplicate_primary_key', NULL),
        if(price < 0, 'business_rule:non_negative_price', NULL)) AS failed_rule
    FROM typed_products
),
checked_orders AS (
    SELECT *, concat_ws(';',
        if(order_id != '', NULL, 'required_value:order_id'),
        if(customer_id != '', NULL, 'required_value:customer_id'),
        if(order_timestamp IS NULL, 'required_value:order_timestamp', NULL),
        if(order_total IS NULL, 'required_value:order_total', NULL),
        if(updated_at IS NULL, 'required_value:updated_at', NULL),
        if(order_id != '', NULL, 'primary_key_null:order_id'),
        if(copy_no > 1, 'duplicate_primary_key', NULL),
        if(order_total < 0, 'business_rule:non_negative_order_total', NULL)) AS failed_rule
    FROM typed_orders
),
checked_items AS (
    SELECT *, concat_ws(';',
        if(order_item_id != '', NULL, 'required_value:order_item_id'),
        if(order_id != '', NULL, 'required_value:order_id'),
        if(product_id != '', NULL, 'required_value:product_id'),
        if(quantity IS NULL, 'required_value:quantity', NULL),
        if(unit_price IS NULL, 'required_value:unit_price', NULL),
        if(line_total IS NULL, 'required_value:line_total', NULL),
        if(order_item_id != '', NULL, 'primary_key_null:order_item_id'),
        if(copy_no > 1, 'duplicate_primary_key', NULL),
        if(quantity <= 0, 'business_rule:positive_quantity', NULL),
        if(line_total < 0, 'business_rule:non_negative_line_total', NULL)) AS failed_rule
    FROM typed_items
),
checked_payments AS (
    SELECT *, concat_ws(';',
        if(payment_id != '', NULL, 'required_value:payment_id'),
        if(order_id != '', NULL, 'required_value:order_id'),
        if(payment_method != '', NULL, 'required_value:payment_method'),
        if(payment_status != '', NULL, 'required_value:payment_status'),
        if(amount IS NULL, 'required_value:amount', NULL),
        if(payment_id != '', NULL, 'primary_key_null:payment_id'),
        if(copy_no > 1, 'duplicate_primary_key', NULL),
        if(amount < 0, 'business_rule:non_negative_payment_amount', NULL)) AS failed_rule
    FROM typed_payments
),
checked_rows (dataset, batch_no, row_id, record_key, updated_at, amount, failed_rule) AS (
    SELECT 'customers', batch_no, row_id, customer_id, updated_at, NULL, failed_rule FROM checked_customers
    UNION ALL SELECT 'products', batch_no, row_id, product_id, updated_at, price, failed_rule FROM checked_products
    UNION ALL SELECT 'orders', batch_no, row_id, order_id, updated_at, order_total, failed_rule FROM checked_orders
    UNION ALL SELECT 'order_items', 0, row_id, order_item_id, NULL, line_total, failed_rule FROM checked_items
    UNION ALL SELECT 'payments', 0, row_id, payment_id, NULL, amount, failed_rule FROM checked_payments
),

-- Silver and Gold, from the first extracts.
valid_customers AS (FROM checked_customers WHERE batch_no = 0 AND failed_rule = ''),
valid_products AS (FROM checked_products WHERE batch_no = 0 AND failed_rule = ''),
valid_orders AS (FROM checked_orders WHERE batch_no = 0 AND failed_rule = ''),
valid_items AS (FROM checked_items WHERE failed_rule = ''),
valid_payments AS (FROM checked_payments WHERE failed_rule = ''),
star_totals (table_name, row_count, unmatched_rows, money_total) AS (
    SELECT 'dim_customer', count(*), 0, NULL FROM valid_customers
    UNION ALL SELECT 'dim_product', count(*), 0, sum(price)::DECIMAL(22,2) FROM valid_products
    UNION ALL SELECT 'dim_date', count(DISTINCT order_timestamp::DATE), 0, NULL FROM valid_orders
    UNION ALL SELECT 'fact_orders', count(*), count(*) - count(c.row_id), sum(order_total)::DECIMAL(22,2)
        FROM valid_orders LEFT JOIN valid_customers c USING (customer_id)
    UNION ALL SELECT 'fact_order_items', count(*), count(*) - count(p.row_id), sum(line_total)::DECIMAL(22,2)
        FROM valid_items LEFT JOIN valid_products p USING (product_id)
),

-- Every source row as a list of its texts, and every trimmed cell of the first extracts.
source_columns (dataset, names) AS (VALUES
    ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'city', 'state', 'country', 'signup_date',
        'updated_at']),
    ('products', ['product_id', 'product_name', 'category', 'price', 'created_at', 'updated_at']),
    ('orders', ['order_id', 'customer_id', 'order_timestamp', 'status', 'order_total', 'updated_at']),
    ('order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'line_total']),
    ('payments', ['payment_id', 'order_id', 'payment_method', 'payment_status', 'amount', 'payment_timestamp'])
),
source_rows (dataset, batch_no, row_id, cells) AS (
    SELECT 'customers', batch_no, row_id,
        [customer_id, first_name, last_name, email, city, state, country, signup_date, updated_at]
    FROM customer_changes
    UNION ALL SELECT 'products', batch_no, row_id,
        [product_id, product_name, category, price, created_at, updated_at] FROM product_changes
    UNION ALL SELECT 'orders', batch_no, row_id,
        [order_id, customer_id, order_timestamp, status, order_total, updated_at] FROM order_changes
    UNION ALL SELECT 'order_items', 0, row_id,
        [order_item_id, order_id, product_id, quantity, unit_price, line_total] FROM raw_order_items
    UNION ALL SELECT 'payments', 0, row_id,
        [payment_id, order_id, payment_method, payment_status, amount, payment_timestamp] FROM raw_payments
),
source_cells AS (
    SELECT dataset, row_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name,
        trim(unnest(cells), ' ') AS cell
    FROM source_rows JOIN source_columns USING (dataset) WHERE batch_no = 0
),

-- Current orders and histories.
newest_orders AS (
    FROM typed_orders WHERE order_id != '' AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, batch_no DESC, row_id DESC) = 1
),
customer_versions AS (
    SELECT customer_id, row_number() OVER timeline::INT AS version_no, first_name, last_name, email, city, state,
        country, updated_at AS valid_from, lead(updated_at) OVER timeline AS valid_to
    FROM (
        FROM (
            SELECT *, [first_name, last_name, email, city, state, country] AS tracked
            FROM typed_customers WHERE customer_id != '' AND updated_at IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY batch_no DESC, row_id DESC) = 1
        )
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY updated_at)
    )
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY updated_at)
),

-- Uploaded files and their records.
uploads AS (SELECT *, nullif(regexp_extract(lower(file_name), '\.(csv|json)$', 1), '') AS file_format FROM upload_files),
csv_lines AS (
    SELECT file_id, line_no, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM (
        SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (
            SELECT file_id, [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line != ''] AS lines
            FROM uploads WHERE file_format = 'csv'
        )
    )
),
csv_headers AS (SELECT file_id, fields AS names FROM csv_lines WHERE line_no = 1),
json_texts AS (
    SELECT file_id, generate_subscripts(texts, 1) AS record_no, unnest(texts) AS text
    FROM (
        SELECT file_id, CASE
            WHEN NOT regexp_matches(file_text, '^\s*\[')
                THEN [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF regexp_matches(line, '\S')]
            WHEN json_valid(file_text) THEN [coalesce(item::VARCHAR, 'null') FOR item IN json_extract(file_text, '$[*]')]
            ELSE ['broken']
        END AS texts
        FROM uploads WHERE file_format = 'json'
    )
),
upload_records AS (
    SELECT file_id, (line_no - 1)::INT AS record_no, names, [nullif(field, '') FOR field IN fields] AS cells,
        len(fields) != len(names) AS is_bad
    FROM csv_lines JOIN csv_headers USING (file_id) WHERE line_no > 1
    UNION ALL
    SELECT file_id, record_no::INT, json_keys(object), json_extract_string(object, '$.*'), object IS NULL
    FROM (SELECT *, if(json_valid(text) AND regexp_matches(text, '^\s*\{'), text, NULL) AS object FROM json_texts)
),
upload_transactions AS (
    SELECT *, cells[list_position(names, 'transaction_id')] AS transaction_id,
        cells[list_position(names, 'customer_id')] AS customer_id, cells[list_position(names, 'amount')] AS amount,
        cells[list_position(names, 'paid_at')] AS paid_at, cells[list_position(names, 'note')] AS note
    FROM upload_records JOIN (SELECT file_id, dataset_name, file_format FROM uploads) USING (file_id)
)

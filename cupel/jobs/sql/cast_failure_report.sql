WITH casts AS (
    SELECT dataset, column_name, CASE
        WHEN column_name IN ('signup_date', 'created_at', 'updated_at', 'order_timestamp', 'payment_timestamp')
            THEN 'timestamp'
        WHEN column_name IN ('price', 'order_total', 'unit_price', 'line_total', 'amount') THEN 'decimal(12,2)'
        WHEN column_name = 'quantity' THEN 'integer'
    END AS target_type
    FROM (SELECT dataset, unnest(names) AS column_name FROM source_columns) WHERE target_type IS NOT NULL
), outcomes AS (
    SELECT *, CASE target_type
        WHEN 'timestamp' THEN read_time(cell) IS NOT NULL
        WHEN 'integer' THEN read_count(cell) IS NOT NULL
        ELSE read_money(cell) IS NOT NULL
    END AS converts, count(*) OVER (PARTITION BY dataset, column_name, cell) AS frequency
    FROM casts LEFT JOIN source_cells USING (dataset, column_name)
)
SELECT dataset, column_name, target_type, count(row_id) - count(nullif(cell, '')) AS blank_count,
    count(*) FILTER (converts) AS converted_count, count(*) FILTER (cell != '' AND NOT converts) AS failed_count,
    first(cell ORDER BY frequency DESC, cell) FILTER (cell != '' AND NOT converts) AS top_failed_value
FROM outcomes GROUP BY ALL

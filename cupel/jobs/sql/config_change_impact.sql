WITH missing AS (
    SELECT dataset, row_id, string_agg('required_value:' || column_name, ';' ORDER BY column_no) AS labels
    FROM source_cells
    WHERE CASE
        WHEN regexp_matches(column_name, '_(at|date|timestamp)$') THEN read_time(cell) IS NULL
        WHEN regexp_matches(column_name, '(price|total|amount)$') THEN read_money(cell) IS NULL
        WHEN column_name = 'quantity' THEN read_count(cell) IS NULL
        ELSE coalesce(cell, '') = ''
    END
    GROUP BY dataset, row_id
), compared AS (
    SELECT dataset, failed_rule AS failed_before,
        concat_ws(';', labels, nullif(regexp_replace(failed_rule, 'required_value:\w+;?', '', 'g'), '')) AS failed_after
    FROM checked_rows LEFT JOIN missing USING (dataset, row_id)
    WHERE batch_no = 0
)
SELECT *, count(*) AS row_count FROM compared WHERE failed_before != failed_after GROUP BY ALL

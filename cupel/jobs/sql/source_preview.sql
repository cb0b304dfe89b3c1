SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY row_id)::INT AS row_no, row_id,
    names AS column_names, cells AS cell_values, len(names)::INT AS column_count,
    count(*) OVER (PARTITION BY dataset) AS row_count
FROM source_rows JOIN source_columns USING (dataset) WHERE batch_no = 0
QUALIFY row_no <= 20

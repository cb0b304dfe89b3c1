WITH counted AS (
    FROM source_rows WHERE cells[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, batch_no, cells[1] ORDER BY row_id DESC) = 1
), paired AS (
    SELECT dataset, cells, lag(cells) OVER (PARTITION BY dataset, cells[1] ORDER BY batch_no) AS old_cells FROM counted
), compared AS (
    SELECT dataset, unnest(names) AS column_name, unnest(old_cells) AS old_value, unnest(cells) AS new_value
    FROM paired JOIN source_columns USING (dataset) WHERE old_cells IS NOT NULL
)
SELECT dataset, column_name, count(*) AS changed_values,
    count(*) FILTER (coalesce(trim(old_value, ' '), '') = '' AND trim(new_value, ' ') != '') AS filled_values,
    count(*) FILTER (coalesce(trim(new_value, ' '), '') = '' AND trim(old_value, ' ') != '') AS erased_values
FROM compared WHERE old_value IS DISTINCT FROM new_value GROUP BY ALL

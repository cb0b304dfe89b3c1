WITH tops AS (
    SELECT dataset, column_name, cell AS top_value, count(*) AS top_count
    FROM source_cells WHERE cell != '' GROUP BY dataset, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY dataset, column_name ORDER BY top_count DESC, cell) = 1
), counts AS (
    SELECT dataset, column_name, count(row_id) AS row_count,
        count(row_id) - count(nullif(cell, '')) AS missing_count,
        count(DISTINCT nullif(cell, '')) AS distinct_count, max(length(nullif(cell, '')))::INT AS max_length
    FROM (SELECT dataset, unnest(names) AS column_name FROM source_columns)
    LEFT JOIN source_cells USING (dataset, column_name) GROUP BY ALL
)
SELECT *, missing_count = 0 AS never_missing, coalesce(top_count, 1) = 1 AS is_unique
FROM counts LEFT JOIN tops USING (dataset, column_name)

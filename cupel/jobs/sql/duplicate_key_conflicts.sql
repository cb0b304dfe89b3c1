WITH keyed AS (
    SELECT dataset, row_id, trim(cells[1], ' ') AS record_key, [trim(cell, ' ') FOR cell IN cells] AS version
    FROM source_rows WHERE batch_no = 0 AND record_key != ''
), repeated AS (
    SELECT dataset, record_key, count(*) AS copies, count(DISTINCT version) AS versions, min(row_id) AS first_row_id
    FROM keyed GROUP BY ALL HAVING copies > 1
), differing AS (
    SELECT dataset, record_key, column_no, column_name FROM keyed JOIN source_cells USING (dataset, row_id)
    GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
SELECT dataset, record_key, copies, versions,
    coalesce(string_agg(column_name, ',' ORDER BY column_no), '') AS differing_columns, first_row_id
FROM repeated LEFT JOIN differing USING (dataset, record_key) GROUP BY ALL

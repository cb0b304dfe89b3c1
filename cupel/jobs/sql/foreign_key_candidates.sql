WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, column_name) AS distinct_values
    FROM (SELECT DISTINCT dataset, column_no, column_name, cell FROM source_cells WHERE cell != '')
)
SELECT child.dataset, child.column_name, child.distinct_values, id.dataset AS parent, count(*) AS matched_values,
    count(*) / child.distinct_values AS matched_share
FROM held child JOIN held id USING (cell)
WHERE id.column_no = 1 AND (child.column_no > 1 OR child.dataset != id.dataset)
GROUP BY child.dataset, child.column_name, child.distinct_values, id.dataset

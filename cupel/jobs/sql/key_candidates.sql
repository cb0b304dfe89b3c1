WITH columns AS (
    SELECT dataset, unnest(names) AS name, generate_subscripts(names, 1) AS column_no FROM source_columns
), keys AS (
    SELECT a.dataset, if(a.name = b.name, a.name, a.name || ',' || b.name) AS key_columns, row_id,
        trim(cells[a.column_no], ' ') AS one, trim(cells[b.column_no], ' ') AS other
    FROM columns a JOIN columns b ON a.dataset = b.dataset AND a.column_no <= b.column_no
    LEFT JOIN source_rows r ON r.dataset = a.dataset AND batch_no = 0
), counts AS (
    SELECT dataset, key_columns, count(row_id) AS all_rows, count(*) FILTER (one != '' AND other != '') AS whole,
        count(DISTINCT (one, other)) FILTER (one != '' AND other != '') AS distinct_keys
    FROM keys GROUP BY ALL
)
SELECT dataset, key_columns, all_rows - whole AS missing_rows, whole - distinct_keys AS duplicate_rows, distinct_keys,
    row_number() OVER (PARTITION BY dataset ORDER BY distinct_keys DESC, key_columns LIKE '%,%', key_columns)::INT
        AS key_rank
FROM counts

SELECT dataset, count(row_id) AS input_records,
    count(*) FILTER (failed_rule = '') AS valid_records,
    count(*) FILTER (failed_rule != '') AS invalid_records,
    count(*) FILTER (failed_rule LIKE '%duplicate%') AS duplicates_removed,
    count(*) FILTER (failed_rule LIKE '%required_value%') AS null_failures,
    count(*) FILTER (failed_rule LIKE '%business_rule%') AS business_rule_failures
FROM source_columns LEFT JOIN (FROM checked_rows WHERE batch_no = 0) USING (dataset)
GROUP BY dataset

SELECT *, lag(invalid_rate) OVER (PARTITION BY dataset ORDER BY batch_no) AS previous_invalid_rate
FROM (
    SELECT dataset, batch_no, count(*) AS input_records, count(*) FILTER (failed_rule != '') AS invalid_records,
        count(*) FILTER (failed_rule LIKE '%duplicate%') AS duplicates_removed,
        count(*) FILTER (failed_rule LIKE '%required_value%') AS null_failures,
        count(*) FILTER (failed_rule LIKE '%business_rule%') AS business_rule_failures,
        invalid_records / input_records AS invalid_rate
    FROM checked_rows WHERE batch_no > 0 GROUP BY dataset, batch_no
)

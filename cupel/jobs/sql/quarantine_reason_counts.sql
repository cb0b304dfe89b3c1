WITH sized AS (SELECT *, count(*) OVER (PARTITION BY dataset) AS input_records FROM checked_rows WHERE batch_no = 0)
SELECT dataset, label, count(*) AS failed_rows, count(*) FILTER (label = failed_rule) AS sole_reason_rows,
    count(*) / any_value(input_records) AS share_of_input
FROM (SELECT *, unnest(string_split(failed_rule, ';')) AS label FROM sized WHERE failed_rule != '')
GROUP BY dataset, label

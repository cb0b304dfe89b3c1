WITH checked AS (
    SELECT *, failed_rule IN ('', 'duplicate_primary_key') AS is_sound FROM checked_rows WHERE record_key != ''
), extracted AS (
    FROM checked WHERE batch_no = 0 QUALIFY row_number() OVER (PARTITION BY dataset, record_key ORDER BY row_id) = 1
), delivered AS (
    FROM checked WHERE batch_no > 0
    QUALIFY row_number() OVER (PARTITION BY dataset, record_key ORDER BY batch_no DESC, row_id DESC) = 1
)
SELECT dataset, CASE
    WHEN e.is_sound IS NULL AND d.is_sound THEN 'new_sound'
    WHEN e.is_sound IS NULL THEN 'new_unsound'
    WHEN e.is_sound AND d.is_sound THEN 'still_sound'
    WHEN e.is_sound THEN 'broken'
    WHEN d.is_sound THEN 'repaired'
    ELSE 'still_unsound'
END AS shift, count(*) AS id_count
FROM delivered d LEFT JOIN extracted e USING (dataset, record_key) GROUP BY ALL

WITH maxima AS (
    SELECT dataset, batch_no, max(updated_at) AS batch_max FROM checked_rows GROUP BY dataset, batch_no
), marks AS (
    SELECT own.dataset, own.batch_no, max(earlier.batch_max) AS watermark
    FROM maxima own LEFT JOIN maxima earlier ON earlier.dataset = own.dataset AND earlier.batch_no < own.batch_no
    GROUP BY own.dataset, own.batch_no
), dated AS (
    SELECT dataset, batch_no, updated_at, watermark
    FROM checked_rows JOIN marks USING (dataset, batch_no) WHERE updated_at IS NOT NULL
)
SELECT dataset, lookback_days, count(*) AS dated_rows,
    count(*) FILTER (updated_at < watermark - to_days(lookback_days)) AS missed_rows,
    missed_rows / dated_rows AS missed_share
FROM (SELECT *, unnest([0, 1, 7, 14, 30, 90]) AS lookback_days FROM dated WHERE batch_no > 0)
GROUP BY dataset, lookback_days

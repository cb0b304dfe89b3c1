WITH months AS (
    SELECT strftime(timezone('UTC', started_at), '%Y-%m') AS run_month, stage, count(*) AS attempts,
        count(DISTINCT run_id) AS runs, count(*) FILTER (status = 'FAILED') AS failures,
        list(duration_seconds ORDER BY duration_seconds)
            FILTER (status = 'SUCCESS' AND isfinite(duration_seconds)) AS seconds
    FROM (SELECT DISTINCT * FROM run_history) GROUP BY ALL
)
SELECT * EXCLUDE (seconds), failures / attempts AS failure_rate, seconds[(len(seconds) + 1) // 2] AS median_seconds,
    seconds[(95 * len(seconds) + 99) // 100] AS p95_seconds, seconds[-1] AS max_seconds
FROM months

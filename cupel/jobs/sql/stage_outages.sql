WITH spells AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
        PARTITION BY stage ORDER BY finished_at, started_at, run_id, status, duration_seconds
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell_no
    FROM (SELECT DISTINCT * FROM run_history)
)
SELECT stage, timezone('UTC', min(finished_at) FILTER (status = 'FAILED')) AS first_failed_at,
    timezone('UTC', max(finished_at) FILTER (status = 'SUCCESS')) AS recovered_at,
    count(*) FILTER (status = 'FAILED') AS failures, count(DISTINCT run_id) FILTER (status = 'FAILED') AS affected_runs
FROM spells GROUP BY stage, spell_no HAVING failures >= 3

WITH runs AS (
    SELECT run_id, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
        list(struct_pack(stage, status, finished_at) ORDER BY started_at DESC, finished_at DESC,
            list_position(['bronze', 'silver', 'gold'], stage) DESC, status DESC) AS newest
    FROM (SELECT DISTINCT * FROM run_history) WHERE stage IN ('bronze', 'silver', 'gold') GROUP BY run_id
)
SELECT run_id, attempts, failures, newest[1].stage AS last_stage, newest[1].status AS last_status,
    timezone('UTC', newest[1].finished_at) AS last_finished_at,
    CASE WHEN last_status != 'SUCCESS' THEN last_stage
        WHEN last_stage = 'bronze' THEN 'silver' WHEN last_stage = 'silver' THEN 'gold' END AS resume_stage,
    len([a FOR a IN newest[1:3] IF a.status = 'FAILED' AND a.stage = newest[1].stage]) = 3 AS retries_exhausted
FROM runs

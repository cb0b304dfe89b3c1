WITH accepted AS (
    SELECT *, ts::DATE = max(ts::DATE) OVER () AS is_second FROM events
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, event_type, event_id, ts, value, props,
    CASE WHEN bool_and(is_second) OVER same_key THEN 'inserted'
        WHEN bool_or(is_second) OVER same_key THEN 'updated' ELSE 'kept' END AS last_action
FROM accepted
WINDOW same_key AS (PARTITION BY user_id, event_type)
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type
    ORDER BY is_second DESC, ts DESC, event_id DESC, value DESC NULLS LAST, props DESC NULLS LAST
) = 1

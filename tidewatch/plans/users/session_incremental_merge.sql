WITH events AS (
    SELECT *, received_ms > (SELECT max(received_ms) FROM user_events) - 86400000 AS is_new
    FROM ${events_in_sessions}
), marked AS (
    SELECT *, coalesce(event_ms - lag(event_ms) OVER own_load > 1800000, true) AS opens_in_load
    FROM events
    WINDOW own_load AS (PARTITION BY session_id, is_new ORDER BY event_ms, record_id)
)
SELECT session_id, start_ms, max(event_ms) AS end_ms, first(user_id ORDER BY step_no) AS user_id,
    count(*) AS total_events,
    bool_or(event_type = 'PURCHASE') AS is_converted,
    count(*) FILTER (is_new) AS new_events,
    count(*) FILTER (opens_in_load AND NOT is_new) AS stored_sessions,
    CASE WHEN new_events = 0 THEN 'UNCHANGED' WHEN stored_sessions = 0 THEN 'INSERTED'
        WHEN stored_sessions = 1 THEN 'EXTENDED' ELSE 'JOINED' END AS merge_action
FROM marked
GROUP BY 1, 2

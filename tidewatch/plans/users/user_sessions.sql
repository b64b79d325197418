SELECT session_id, start_ms, max(event_ms) AS end_ms,
    first(user_id ORDER BY step_no) AS user_id,
    count(*) AS total_events,
    (end_ms - start_ms) // 60000 AS duration_minutes,
    list(event_type ORDER BY step_no) AS conversion_path,
    bool_or(event_type = 'PURCHASE') AS is_converted,
    is_converted OR total_events > 5 AS is_complete
FROM ${events_in_sessions}
GROUP BY 1, 2

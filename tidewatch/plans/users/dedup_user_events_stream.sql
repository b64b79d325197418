SELECT record_id, received_ms, event_id, user_id, event_type, event_ms, session_id, page
FROM user_events
WHERE event_ms > 0 AND event_ms >= received_ms - 86400000
QUALIFY coalesce(event_id, '') = ''
    OR row_number() OVER (PARTITION BY event_id, event_ms ORDER BY received_ms, record_id) = 1

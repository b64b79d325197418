-- The complete sessions of the events that arrived within a day.
WITH marked AS (
    SELECT *, coalesce(event_ms - lag(event_ms) OVER history > 1800000, true) AS opens
    FROM user_events
    WHERE session_id <> '' AND event_type IS NOT NULL AND event_ms > 0
        AND event_ms >= received_ms - 86400000
    WINDOW history AS (PARTITION BY session_id ORDER BY event_ms, record_id)
), labelled AS (
    SELECT *,
        max(event_ms) FILTER (opens) OVER (PARTITION BY session_id ORDER BY event_ms, record_id)
            AS start_ms
    FROM marked
)
SELECT session_id, start_ms, max(event_ms) AS end_ms,
    first(user_id ORDER BY event_ms, record_id) AS user_id,
    count(*) AS total_events,
    (end_ms - start_ms) // 60000 AS duration_minutes,
    list(event_type ORDER BY event_ms, record_id) AS conversion_path,
    bool_or(event_type = 'PURCHASE') AS is_converted
FROM labelled
GROUP BY 1, 2
HAVING is_converted OR total_events > 5

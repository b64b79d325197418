-- Each event with the start of its session and its number within it.
WITH marked AS (
    SELECT *, coalesce(event_ms - lag(event_ms) OVER history > 1800000, true) AS opens
    FROM user_events
    WHERE session_id <> '' AND event_type IS NOT NULL AND event_ms > 0
    WINDOW history AS (PARTITION BY session_id ORDER BY event_ms, record_id)
), labelled AS (
    SELECT *,
        max(event_ms) FILTER (opens) OVER (PARTITION BY session_id ORDER BY event_ms, record_id)
            AS start_ms
    FROM marked
)
SELECT *,
    row_number() OVER (PARTITION BY session_id, start_ms ORDER BY event_ms, record_id) AS step_no
FROM labelled

WITH timely AS (
    SELECT * FROM user_events
    WHERE user_id <> '' AND event_ms > 0 AND event_ms >= received_ms - 86400000
)
SELECT record_id, user_id, session_id, page, event_ms, event_ms + 1800000 AS deadline_ms
FROM timely AS addition
WHERE event_type = 'ADD_TO_CART' AND NOT EXISTS (
    SELECT 1 FROM timely AS purchase
    WHERE purchase.event_type = 'PURCHASE' AND purchase.user_id = addition.user_id
        AND purchase.event_ms - addition.event_ms BETWEEN 0 AND 1800000
)

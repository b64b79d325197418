WITH accepted AS (
    SELECT *, received_ms - event_ms AS lag_ms
    FROM user_events
    WHERE event_type IS NOT NULL AND event_ms IS NOT NULL
)
SELECT record_id, 'REJECTED' AS finding, user_id, NULL::BIGINT AS lag_ms, NULL::VARCHAR AS detail
FROM user_events ANTI JOIN accepted USING (record_id)
UNION ALL
SELECT record_id, 'PURCHASE', user_id, lag_ms, session_id
FROM accepted WHERE event_type = 'PURCHASE'
UNION ALL
SELECT record_id, 'LOGIN', user_id, lag_ms, page FROM accepted WHERE event_type = 'LOGIN'
UNION ALL
SELECT record_id, 'HIGH_LAG', user_id, lag_ms, NULL FROM accepted WHERE lag_ms > 500

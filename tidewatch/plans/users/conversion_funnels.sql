SELECT user_id, event_ms // 86400000 * 86400000 AS day_start_ms,
    list(event_type ORDER BY event_ms, record_id) AS funnel_steps,
    count(*) AS touchpoints,
    min(event_ms) AS first_step_ms,
    bool_or(event_type = 'PURCHASE') AS is_converted,
    max(event_ms) FILTER (event_type = 'PURCHASE') AS conversion_ms,
    coalesce((conversion_ms - first_step_ms) // 60000, 0) AS minutes_to_convert
FROM user_events
WHERE user_id <> '' AND event_ms > 0
    AND event_type IN ('PURCHASE', 'SIGNUP', 'SUBSCRIPTION', 'ADD_TO_CART')
GROUP BY 1, 2

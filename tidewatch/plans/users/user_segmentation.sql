SELECT user_id, event_ms // 3600000 * 3600000 AS window_start_ms,
    count(*) AS event_count,
    count(DISTINCT event_type) AS type_count,
    max(event_ms) AS last_active_ms,
    CASE WHEN bool_or(event_type = 'PURCHASE') THEN 'CUSTOMER'
        WHEN event_count > 10 THEN 'HIGH_ENGAGEMENT'
        WHEN event_count > 3 THEN 'MEDIUM_ENGAGEMENT'
        ELSE 'LOW_ENGAGEMENT' END AS segment,
    least(10, event_count * type_count / 10) AS activity_score,
    CASE WHEN activity_score > 7 THEN 'HIGH' WHEN activity_score > 4 THEN 'MEDIUM' ELSE 'LOW' END
        AS engagement_level
FROM user_events
WHERE user_id <> '' AND event_type IS NOT NULL AND event_ms > 0
GROUP BY 1, 2

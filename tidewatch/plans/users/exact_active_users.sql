-- The true counts that the hourly estimates of users and sessions approximate.
SELECT event_ms // 3600000 * 3600000 AS window_start_ms, count(*) AS event_count,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT nullif(session_id, '')) AS active_sessions
FROM user_events
WHERE user_id <> '' AND event_ms > 0 AND event_ms >= received_ms - 86400000
GROUP BY 1

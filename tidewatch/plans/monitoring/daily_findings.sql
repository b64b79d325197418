WITH findings AS (
    SELECT 'stock_prices' AS topic, record_id, finding FROM ${stock_checks_job}
    UNION ALL
    SELECT 'user_events', record_id, finding FROM ${user_event_checks_job}
    UNION ALL
    SELECT 'sensor_readings', record_id, finding FROM ${sensor_checks_job}
    UNION ALL
    SELECT 'weather_reports', record_id, finding FROM ${weather_checks_job}
)
SELECT topic, received_ms // 86400000 * 86400000 AS day_start_ms, finding, count(*) AS records,
    count(DISTINCT nullif(subject, '')) AS subjects
FROM findings JOIN ${all_records} USING (topic, record_id)
GROUP BY 1, 2, 3

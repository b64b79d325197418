WITH fleet AS (
    SELECT sensor_id, min(event_ms) AS first_seen_ms, max(event_ms) AS last_seen_ms,
        last(battery_level ORDER BY event_ms, record_id) AS battery_level,
        last(record_key ORDER BY event_ms, record_id) AS record_key,
        last(metadata['firmware_version'] ORDER BY event_ms, record_id) AS firmware_version,
        coalesce(list_sort(list(DISTINCT sensor_type) FILTER (sensor_type <> '')), [])
            AS sensor_types
    FROM ${battery_reports}
    GROUP BY sensor_id
)
SELECT *,
    CASE WHEN battery_level < 20 THEN 'LOW_BATTERY'
        WHEN (SELECT max(received_ms) FROM sensor_readings) - last_seen_ms > 300000 THEN 'OFFLINE'
        ELSE 'OK' END AS health
FROM fleet

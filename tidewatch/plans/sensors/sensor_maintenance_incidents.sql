WITH islands AS (
    SELECT *, lead(event_ms) OVER history AS next_ms,
        row_number() OVER history - row_number() OVER (
            PARTITION BY sensor_id, maintenance_type ORDER BY event_ms, record_id
        ) AS island
    FROM ${battery_reports}
    WINDOW history AS (PARTITION BY sensor_id ORDER BY event_ms, record_id)
)
SELECT first(record_id ORDER BY event_ms, record_id) AS first_record_id,
    sensor_id, maintenance_type,
    min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS alert_count,
    min(battery_level) AS min_battery, last(next_ms ORDER BY event_ms, record_id) AS cleared_ms
FROM islands
WHERE maintenance_type IS NOT NULL
GROUP BY sensor_id, maintenance_type, island

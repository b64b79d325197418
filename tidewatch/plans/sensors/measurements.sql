-- The readings that are fit for statistics.
SELECT * EXCLUDE (metadata), sensor_id || '_' || sensor_type AS sensor_key,
    event_ms // 60000 * 60000 AS minute_ms
FROM sensor_readings
WHERE sensor_id <> '' AND sensor_type IS NOT NULL AND event_ms > 0 AND isfinite(reading)

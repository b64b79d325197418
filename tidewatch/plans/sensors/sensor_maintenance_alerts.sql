SELECT record_id, sensor_id, event_ms, battery_level, maintenance_type
FROM ${battery_reports}
WHERE maintenance_type IS NOT NULL

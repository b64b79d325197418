-- The readings that tell a battery level, with the maintenance that each calls for.
SELECT *,
    CASE WHEN battery_level < 20 THEN 'LOW_BATTERY'
        WHEN received_ms - event_ms > 300000 THEN 'OFFLINE' END AS maintenance_type
FROM sensor_readings
WHERE sensor_id <> '' AND battery_level IS NOT NULL AND event_ms > 0

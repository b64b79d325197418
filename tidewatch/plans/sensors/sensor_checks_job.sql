WITH accepted AS (
    SELECT * FROM sensor_readings
    WHERE sensor_type IS NOT NULL AND reading IS NOT NULL AND battery_level IS NOT NULL
        AND event_ms IS NOT NULL
)
SELECT record_id, 'REJECTED' AS finding, sensor_id, NULL::DOUBLE AS observed
FROM sensor_readings ANTI JOIN accepted USING (record_id)
UNION ALL
SELECT record_id, 'TEMPERATURE_ANOMALY', sensor_id, reading FROM accepted
WHERE sensor_type = 'temperature' AND (isfinite(reading) OR isinf(reading))
    AND (reading > 50 OR reading < -5)
UNION ALL
SELECT record_id, 'LOW_BATTERY', sensor_id, battery_level FROM accepted WHERE battery_level < 10
UNION ALL
SELECT record_id, 'HIGH_LAG', sensor_id, received_ms - event_ms FROM accepted
WHERE received_ms - event_ms > 2000

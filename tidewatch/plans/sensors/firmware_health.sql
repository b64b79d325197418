WITH readings AS (
    SELECT *, coalesce(metadata['firmware_version'], '') AS firmware_version,
        CASE WHEN regexp_full_match(metadata['calibration_date'], '\d{4}-\d{2}-\d{2}') THEN
            event_ms // 86400000
                - (try_cast(metadata['calibration_date'] AS DATE) - DATE '1970-01-01')
        END AS age
    FROM sensor_readings
    WHERE sensor_id <> '' AND sensor_type IS NOT NULL AND event_ms > 0
)
SELECT firmware_version, sensor_type, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
    count(*) FILTER (isfinite(reading) IS NOT TRUE) AS bad_readings,
    count(*) FILTER (
        sensor_type = 'temperature' AND isfinite(reading) AND (reading > 50 OR reading < -5)
    ) AS temperature_anomalies,
    count(DISTINCT sensor_id) FILTER (battery_level < 10) AS low_battery_sensors,
    count(*) FILTER (received_ms - event_ms > 2000) AS high_lag_readings,
    avg(age) FILTER (age >= 0) AS mean_calibration_days
FROM readings
GROUP BY 1, 2

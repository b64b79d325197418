-- The table of all alerts. Its payloads equal these as JSON values, though not as text.
WITH alerts AS (
    SELECT 'MOVING_AVERAGE_CHANGE' AS alert_type, record_id, window_start_ms AS detail_id,
        symbol AS alert_key, event_ms,
        to_json({
            symbol: symbol, currentAverage: current_average, previousAverage: previous_average,
            changePercent: change_percent
        }) AS fields
    FROM ${stock_moving_average_alerts}
    UNION ALL
    SELECT 'VOLUME_SURGE', record_id, window_start_ms, symbol, event_ms,
        to_json({
            symbol: symbol, currentVolume: current_volume, averageVolume: average_volume,
            surgeMultiplier: surge_multiplier
        })
    FROM ${volume_surge_alerts}
    UNION ALL
    SELECT 'HIGH_VOLATILITY', record_id, 0, symbol, event_ms,
        to_json({symbol: symbol, volatilityScore: volatility_score, threshold: 0.02, period: 5})
    FROM ${stock_volatility}
    WHERE is_high
    UNION ALL
    SELECT 'SENSOR_ANOMALY', record_id, window_start_ms, sensor_key, event_ms,
        to_json({
            sensorKey: sensor_key, currentValue: current_value, mean: mean_value,
            standardDeviation: std_dev, zScore: z_score
        })
    FROM ${sensor_anomalies}
    UNION ALL
    SELECT 'SENSOR_MAINTENANCE', record_id, 0, sensor_id, event_ms,
        to_json({
            sensorId: sensor_id, batteryLevel: battery_level, lastSeen: event_ms,
            maintenanceType: maintenance_type
        })
    FROM ${sensor_maintenance_alerts}
    UNION ALL
    SELECT 'WEATHER_SENSOR_CORRELATION', reading_record_id, weather_record_id, sensor_id, event_ms,
        to_json({
            sensorId: sensor_id, sensorTemperature: sensor_temperature,
            weatherTemperature: weather_temperature, deviation: deviation
        })
    FROM ${sensor_weather_deviations}
)
SELECT * EXCLUDE (fields),
    json_merge_patch(fields, to_json({alertType: alert_type, timestamp: event_ms}))::VARCHAR
        AS payload
FROM alerts

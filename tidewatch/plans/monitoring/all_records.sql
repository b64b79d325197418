-- The records of all four streams, with their key, their lag limit and whether they are rejected.
SELECT 'stock_prices' AS topic, 'protobuf' AS wire_format, record_id, received_ms, event_ms,
    symbol AS subject, NULL::INT AS lag_limit_ms,
    (isfinite(price) AND price > 0) IS NOT TRUE AS is_rejected
FROM stock_prices
UNION ALL
SELECT 'user_events', 'protobuf', record_id, received_ms, event_ms, user_id, 500,
    event_type IS NULL OR event_ms IS NULL
FROM user_events
UNION ALL
SELECT 'sensor_readings', 'avro', record_id, received_ms, event_ms, sensor_id, 2000,
    sensor_type IS NULL OR reading IS NULL OR battery_level IS NULL OR event_ms IS NULL
FROM sensor_readings
UNION ALL
SELECT 'weather_reports', 'avro', record_id, received_ms, event_ms, station_id, 5000,
    temperature IS NULL OR wind_speed IS NULL OR event_ms IS NULL
FROM weather_reports

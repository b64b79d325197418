SELECT sensor.record_id AS reading_record_id, report.record_id AS weather_record_id, sensor_id,
    station_id, sensor.event_ms, reading AS sensor_temperature, temperature AS weather_temperature,
    abs(reading - temperature) AS deviation
FROM ${measurements} AS sensor
JOIN (SELECT * FROM weather_reports WHERE isfinite(temperature) AND event_ms > 0) AS report
    ON sensor.record_key = report.record_key AND abs(sensor.event_ms - report.event_ms) <= 120000
WHERE sensor_type = 'temperature' AND deviation > 10

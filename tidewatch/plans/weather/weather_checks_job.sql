WITH accepted AS (
    SELECT * FROM weather_reports
    WHERE temperature IS NOT NULL AND wind_speed IS NOT NULL AND event_ms IS NOT NULL
)
SELECT record_id, 'REJECTED' AS finding, station_id, NULL::DOUBLE AS observed
FROM weather_reports ANTI JOIN accepted USING (record_id)
UNION ALL
SELECT record_id, 'EXTREME_TEMPERATURE', station_id, temperature FROM accepted
WHERE (isfinite(temperature) OR isinf(temperature)) AND (temperature > 50 OR temperature < -20)
UNION ALL
SELECT record_id, 'HIGH_WIND', station_id, wind_speed FROM accepted
WHERE (isfinite(wind_speed) OR isinf(wind_speed)) AND wind_speed > 50
UNION ALL
SELECT record_id, 'HIGH_LAG', station_id, received_ms - event_ms FROM accepted
WHERE received_ms - event_ms > 5000

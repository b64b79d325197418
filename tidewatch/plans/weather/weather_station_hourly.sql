WITH reports AS (
    SELECT station_id, event_ms // 3600000 * 3600000 AS window_start_ms,
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
        if(isfinite(pressure), pressure, NULL) AS pressure,
        if(isfinite(wind_speed), wind_speed, NULL) AS wind_speed,
        if(wind_direction BETWEEN 0 AND 360, (wind_direction + 22) // 45 % 8, NULL) AS sector
    FROM weather_reports
    WHERE station_id <> '' AND event_ms > 0
), tallied AS (
    SELECT *, count(sector) OVER (PARTITION BY station_id, window_start_ms, sector) AS tally
    FROM reports
)
SELECT station_id, window_start_ms, count(*) AS reports,
    min(temperature) AS min_temperature,
    max(temperature) AS max_temperature,
    avg(temperature) AS mean_temperature,
    avg(humidity) AS mean_humidity,
    avg(pressure) AS mean_pressure,
    max(wind_speed) AS max_wind_speed,
    count(*) FILTER (temperature > 50 OR temperature < -20) AS extreme_reports,
    count(*) FILTER (wind_speed > 50) AS high_wind_reports,
    first(sector ORDER BY tally DESC, sector) AS wind_sector
FROM tallied
GROUP BY 1, 2

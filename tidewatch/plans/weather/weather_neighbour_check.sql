WITH hours AS (
    SELECT station_id, event_ms // 3600000 * 3600000 AS window_start_ms,
        avg(temperature) AS mean_temperature,
        radians(last(geo.latitude ORDER BY event_ms, record_id)) AS latitude,
        radians(last(geo.longitude ORDER BY event_ms, record_id)) AS longitude
    FROM weather_reports
    WHERE station_id <> '' AND event_ms > 0 AND isfinite(temperature)
        AND geo.latitude BETWEEN -90 AND 90 AND geo.longitude BETWEEN -180 AND 180
    GROUP BY 1, 2
)
SELECT own.station_id, own.window_start_ms, own.mean_temperature, count(*) AS neighbour_count,
    median(other.mean_temperature) AS neighbour_temperature,
    abs(own.mean_temperature - neighbour_temperature) AS deviation,
    deviation > 10 AS is_suspect
FROM hours AS own
JOIN hours AS other
    ON own.window_start_ms = other.window_start_ms AND own.station_id <> other.station_id
WHERE 2 * 6371 * asin(least(1, sqrt(
    sin((own.latitude - other.latitude) / 2) ^ 2
    + cos(own.latitude) * cos(other.latitude) * sin((own.longitude - other.longitude) / 2) ^ 2
))) <= 25
GROUP BY 1, 2, 3
HAVING count(*) >= 2

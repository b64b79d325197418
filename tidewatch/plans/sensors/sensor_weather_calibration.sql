WITH pairs AS (
    SELECT sensor_id, reading, temperature
    FROM ${measurements} AS sensor
    JOIN (SELECT * FROM weather_reports WHERE event_ms > 0) AS report
        ON sensor.record_key = report.record_key
            AND abs(sensor.event_ms - report.event_ms) <= 120000
    WHERE sensor_type = 'temperature' AND reading BETWEEN -5 AND 50
        AND temperature BETWEEN -20 AND 50
    QUALIFY row_number() OVER (
        PARTITION BY sensor.record_id
        ORDER BY abs(sensor.event_ms - report.event_ms), report.record_id
    ) = 1
), lines AS (
    SELECT sensor_id, count(*) AS pair_count, regr_intercept(reading, temperature) AS intercept,
        regr_slope(reading, temperature) AS slope
    FROM pairs
    GROUP BY sensor_id
    HAVING count(*) >= 10 AND min(temperature) < max(temperature)
)
SELECT lines.*, sqrt(avg((reading - intercept - slope * temperature) ^ 2)) AS rmse,
    avg(reading - temperature) AS mean_bias
FROM lines JOIN pairs USING (sensor_id)
GROUP BY ALL

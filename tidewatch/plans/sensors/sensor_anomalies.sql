SELECT record_id, minute_ms - back * 60000 AS window_start_ms, sensor_key, event_ms,
    count(*) OVER so_far AS reading_count,
    reading AS current_value,
    avg(reading) OVER so_far AS mean_value,
    stddev_samp(reading) OVER so_far AS std_dev,
    (reading - mean_value) / nullif(std_dev, 0) AS z_score
FROM ${measurements}, range(10) AS hops(back)
WINDOW so_far AS (PARTITION BY sensor_key, minute_ms - back * 60000 ORDER BY event_ms, record_id)
QUALIFY min(reading) OVER so_far < max(reading) OVER so_far AND abs(z_score) > 2.5

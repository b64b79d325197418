SELECT sensor_key, minute_ms - back * 60000 AS window_start_ms,
    count(*) AS reading_count,
    avg(reading) AS mean_value,
    if(min(reading) = max(reading), 0, stddev_samp(reading)) AS std_dev,
    last(reading ORDER BY event_ms, record_id) AS current_value,
    if(std_dev = 0, 0, (current_value - mean_value) / std_dev) AS z_score
FROM ${measurements}, range(10) AS hops(back)
GROUP BY 1, 2

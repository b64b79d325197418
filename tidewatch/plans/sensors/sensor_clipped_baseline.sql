WITH RECURSIVE passes AS (
    SELECT sensor_id, sensor_type, event_ms // 3600000 * 3600000 AS window_start_ms,
        count(*) AS reading_count, 0 AS rounds, list(reading) AS kept
    FROM ${measurements}
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT sensor_id, sensor_type, window_start_ms, reading_count, rounds + 1,
        list_filter(kept, lambda value: abs(value - mean) <= 2.5 * deviation) AS inliers
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    WHERE rounds < 10 AND list_min(kept) < list_max(kept) AND len(inliers) < len(kept)
)
SELECT sensor_id, sensor_type, window_start_ms, reading_count, len(kept) AS kept_count, rounds,
    list_avg(kept) AS mean_value,
    if(list_min(kept) = list_max(kept), 0, list_stddev_samp(kept)) AS std_dev
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_id, sensor_type, window_start_ms)

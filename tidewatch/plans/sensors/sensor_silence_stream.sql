WITH signs AS (
    SELECT sensor_id, received_ms AS last_heard_ms,
        last(battery_level ORDER BY record_id) AS battery_level
    FROM sensor_readings
    WHERE sensor_id <> ''
    GROUP BY 1, 2
), gaps AS (
    SELECT *, lead(last_heard_ms) OVER (PARTITION BY sensor_id ORDER BY last_heard_ms) AS back_ms,
        (SELECT max(received_ms) FROM sensor_readings) AS now_ms
    FROM signs
)
SELECT sensor_id, last_heard_ms, back_ms, coalesce(back_ms, now_ms) - last_heard_ms AS silent_ms,
    battery_level
FROM gaps
WHERE silent_ms > 300000

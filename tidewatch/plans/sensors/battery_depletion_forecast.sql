WITH rises AS (
    SELECT *, battery_level - lag(battery_level) OVER history AS rise
    FROM ${battery_reports}
    WHERE battery_level BETWEEN 0 AND 100 AND received_ms - event_ms <= 86400000
    WINDOW history AS (PARTITION BY sensor_id ORDER BY event_ms, record_id)
), numbered AS (
    SELECT *, count(*) FILTER (rise > 20) OVER history AS battery_no
    FROM rises
    WINDOW history AS (PARTITION BY sensor_id ORDER BY event_ms, record_id)
), current_battery AS (
    SELECT *, (event_ms - max(event_ms) OVER sensor) / 86400000 AS days
    FROM numbered
    WINDOW sensor AS (PARTITION BY sensor_id)
    QUALIFY battery_no = max(battery_no) OVER sensor
)
SELECT sensor_id, count(*) AS reading_count, max(event_ms) AS last_seen_ms,
    -regr_slope(battery_level, days) AS drain_per_day,
    regr_intercept(battery_level, days) AS fitted_level,
    CASE WHEN drain_per_day > 0.001 THEN greatest(0, (fitted_level - 20) / drain_per_day) END
        AS days_left
FROM current_battery
GROUP BY sensor_id
HAVING count(*) >= 10 AND max(event_ms) - min(event_ms) >= 3600000

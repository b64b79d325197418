-- The true counts that the audience rollup approximates.
WITH events AS (
    SELECT user_id, event_type, event_ms // 86400000 * 86400000 AS day,
        coalesce(country, '') AS land, coalesce(device, '') AS kind
    FROM user_events
    WHERE user_id <> '' AND event_ms > 0
)
SELECT grouping(day, land, kind)::INT AS rollup_level, coalesce(day, -1) AS day_start_ms,
    coalesce(land, '*') AS country, coalesce(kind, '*') AS device, count(*) AS event_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (event_type = 'PURCHASE') AS buyer_count
FROM events
GROUP BY CUBE (day, land, kind)

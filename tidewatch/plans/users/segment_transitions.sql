WITH moves AS (
    SELECT user_id, window_start_ms // 86400000 * 86400000 AS day_start_ms,
        lag(segment, 1, 'NEW') OVER (PARTITION BY user_id ORDER BY window_start_ms) AS from_segment,
        segment AS to_segment
    FROM ${user_segmentation}
)
SELECT day_start_ms, from_segment, to_segment, count(*) AS transitions,
    count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY day_start_ms, from_segment) AS transition_share
FROM moves
GROUP BY 1, 2, 3

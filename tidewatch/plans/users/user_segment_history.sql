WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY window_start_ms)
            - row_number() OVER (PARTITION BY user_id, segment ORDER BY window_start_ms) AS island
    FROM ${user_segmentation}
)
SELECT user_id, min(window_start_ms) AS valid_from_ms,
    lead(min(window_start_ms)) OVER (PARTITION BY user_id ORDER BY min(window_start_ms))
        AS valid_to_ms,
    segment, valid_to_ms IS NULL AS is_current, count(*) AS active_hours,
    sum(event_count)::BIGINT AS event_count
FROM islands
GROUP BY user_id, segment, island

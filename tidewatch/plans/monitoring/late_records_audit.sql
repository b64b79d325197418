WITH arrivals AS (
    SELECT topic, received_ms,
        CASE WHEN event_ms > 0
            THEN max(event_ms) OVER (PARTITION BY topic ORDER BY received_ms, record_id) - event_ms
        END AS behind
    FROM ${all_records}
)
SELECT topic, received_ms // 3600000 * 3600000 AS window_start_ms, count(*) AS records,
    count(*) FILTER (behind IS NULL) AS untimed,
    count(*) FILTER (behind > 0) AS out_of_order,
    count(*) FILTER (behind > 300000) AS over_five_minutes,
    count(*) FILTER (behind > 86400000) AS too_late,
    max(behind) AS max_behind_ms
FROM arrivals
GROUP BY 1, 2

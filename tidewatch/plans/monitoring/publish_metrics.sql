SELECT topic, wire_format, sent_ms // 300000 * 300000 AS window_start_ms, count(*) AS sends,
    count(*) FILTER (outcome = 'ACKED') AS acked,
    count(*) FILTER (outcome = 'FAILED') AS failures,
    count(*) FILTER (outcome = 'ERROR') AS errors,
    sends - acked - failures - errors AS unknown_outcomes,
    (failures + errors) / sends AS failure_share,
    avg(duration_ms) FILTER (outcome = 'ACKED' AND duration_ms >= 0) AS mean_duration_ms,
    max(duration_ms) FILTER (outcome = 'ACKED' AND duration_ms >= 0) AS max_duration_ms
FROM (SELECT DISTINCT * FROM publish_log)
GROUP BY 1, 2, 3

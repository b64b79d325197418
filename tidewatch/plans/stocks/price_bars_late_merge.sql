SELECT symbol, event_ms // 3600000 * 3600000 AS window_start_ms,
    first(price ORDER BY event_ms, record_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY event_ms, record_id) AS close_price,
    count(*) AS tick_count,
    sum(volume)::BIGINT AS total_volume,
    sum(price * volume) / nullif(sum(volume), 0) AS average_price,
    count(*) FILTER (is_late) AS late_ticks,
    CASE WHEN late_ticks = 0 THEN 'UNCHANGED' WHEN late_ticks = tick_count THEN 'INSERTED'
        ELSE 'UPDATED' END AS merge_action
FROM ${valid_ticks}
GROUP BY 1, 2

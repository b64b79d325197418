SELECT record_id, minute_ms AS window_start_ms,
    row_number() OVER so_far AS update_no,
    (sum(volume) OVER so_far)::BIGINT AS total_volume,
    sum(price * volume) OVER so_far / nullif(sum(volume) OVER so_far, 0) AS average_price,
    count(DISTINCT symbol) OVER so_far AS active_symbols
FROM ${valid_ticks}
WHERE NOT is_late
WINDOW so_far AS (PARTITION BY minute_ms ORDER BY received_ms, record_id)

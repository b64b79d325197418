SELECT symbol, minute_ms AS window_start_ms,
    first(price ORDER BY event_ms, record_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY event_ms, record_id) AS close_price,
    count(*) AS tick_count,
    sum(volume)::BIGINT AS total_volume,
    last(volume ORDER BY event_ms, record_id) AS last_volume,
    avg(volume) AS average_volume,
    sum(price * volume) / nullif(sum(volume), 0) AS average_price
FROM ${valid_ticks}
GROUP BY ALL

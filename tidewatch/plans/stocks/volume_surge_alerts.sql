SELECT record_id, symbol, minute_ms AS window_start_ms, event_ms,
    row_number() OVER so_far AS tick_no,
    volume AS current_volume,
    avg(volume) OVER so_far AS average_volume,
    volume / avg(volume) OVER so_far AS surge_multiplier
FROM ${valid_ticks}
WINDOW so_far AS (PARTITION BY symbol, minute_ms ORDER BY event_ms, record_id)
QUALIFY volume::HUGEINT * tick_no > 3 * sum(volume) OVER so_far

WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT record_id, symbol, event_ms, price,
        row_number() OVER (PARTITION BY symbol ORDER BY event_ms, record_id) AS tick_no
    FROM ${valid_ticks}
), smoothed AS (
    SELECT *, price AS smoothed_price, false AS is_jump FROM numbered WHERE tick_no = 1
    UNION ALL
    SELECT tick.*, 2 / 21 * tick.price + (1 - 2 / 21) * past.smoothed_price,
        abs(tick.price - past.smoothed_price) > 0.05 * past.smoothed_price
    FROM smoothed AS past
    JOIN numbered AS tick ON tick.symbol = past.symbol AND tick.tick_no = past.tick_no + 1
)
SELECT * EXCLUDE (tick_no) FROM smoothed

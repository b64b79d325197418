WITH pairs AS (
    SELECT search.record_id, search.user_id, search.event_ms, search.symbol,
        tick.record_id AS tick_id, tick.event_ms AS tick_ms, tick.price, tick.volume,
        abs(tick.event_ms - search.event_ms) <= 120000 AS is_near
    FROM ${stock_searches} AS search
    LEFT JOIN ${valid_ticks} AS tick ON tick.symbol = search.symbol
    WHERE search.symbol IS NOT NULL
)
SELECT record_id, user_id, event_ms, symbol,
    count(*) FILTER (is_near) AS tick_count,
    coalesce(sum(volume) FILTER (is_near), 0)::BIGINT AS total_volume,
    min(price) FILTER (is_near) AS low_price,
    max(price) FILTER (is_near) AS high_price,
    last(price ORDER BY tick_ms, tick_id) FILTER (tick_ms <= event_ms) AS last_price,
    event_ms - max(tick_ms) FILTER (tick_ms <= event_ms) AS price_age_ms
FROM pairs
GROUP BY 1, 2, 3, 4

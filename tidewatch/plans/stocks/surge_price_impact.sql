SELECT surge.record_id, surge.symbol, surge.event_ms, surge.price,
    count(follower.record_id) AS follower_count,
    last(follower.price ORDER BY follower.event_ms, follower.record_id) AS end_price,
    max(follower.price) AS high_price,
    min(follower.price) AS low_price,
    100 * (end_price - surge.price) / surge.price AS change_percent
FROM ${valid_ticks} AS surge
SEMI JOIN ${volume_surge_alerts} AS alert USING (record_id)
LEFT JOIN ${valid_ticks} AS follower
    ON follower.symbol = surge.symbol AND follower.event_ms - surge.event_ms BETWEEN 1 AND 300000
GROUP BY 1, 2, 3, 4

WITH quotes AS (
    SELECT *,
        CASE WHEN isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask > 0
            THEN ((ask - bid) / price) * 100 END AS spread
    FROM ${valid_ticks}
)
SELECT symbol, coalesce(exchange_code, '') AS exchange_code,
    event_ms // 86400000 * 86400000 AS day_start_ms,
    count(*) AS tick_count,
    count(*) FILTER (volume > 100000) AS high_volume_ticks,
    count(spread) AS quoted_ticks,
    count(*) FILTER (spread < 0) AS crossed_ticks,
    count(*) FILTER (spread > 1) AS wide_ticks,
    avg(spread) FILTER (spread >= 0) AS mean_spread,
    max(spread) FILTER (spread >= 0) AS max_spread,
    sum(spread * volume) FILTER (spread >= 0) / nullif(sum(volume) FILTER (spread >= 0), 0)
        AS weighted_spread
FROM quotes
GROUP BY 1, 2, 3

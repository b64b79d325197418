WITH steps AS (
    SELECT *, abs(price - lag(price) OVER history) / lag(price) OVER history AS step
    FROM ${valid_ticks}
    WINDOW history AS (PARTITION BY symbol ORDER BY event_ms, record_id)
)
SELECT record_id, symbol, event_ms,
    (count(*) OVER (history ROWS 19 PRECEDING))::INT AS price_count,
    coalesce(avg(step) OVER (history ROWS 18 PRECEDING), 0) AS volatility_score,
    volatility_score > 0.02 AS is_high
FROM steps
WINDOW history AS (PARTITION BY symbol ORDER BY event_ms, record_id)

-- The ticks that are fit for analytics.
SELECT *, event_ms // 60000 * 60000 AS minute_ms, received_ms - event_ms > 86400000 AS is_late
FROM stock_prices
WHERE symbol <> '' AND event_ms > 0 AND isfinite(price) AND price > 0 AND volume >= 0

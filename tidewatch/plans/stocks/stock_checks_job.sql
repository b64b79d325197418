WITH judged AS (
    SELECT *, coalesce(isfinite(price) AND price > 0, false) AS accepted,
        ((ask - bid) / nullif(price, 0)) * 100 AS spread
    FROM stock_prices
)
SELECT record_id, 'REJECTED' AS finding, symbol, event_ms, NULL::DOUBLE AS observed
FROM judged WHERE NOT accepted
UNION ALL
SELECT record_id, 'HIGH_VOLUME', symbol, event_ms, volume
FROM judged WHERE accepted AND volume > 100000
UNION ALL
SELECT record_id, 'WIDE_SPREAD', symbol, event_ms, spread
FROM judged WHERE accepted AND spread > 1 AND (isfinite(spread) OR isinf(spread))

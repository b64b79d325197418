-- The blocks of twenty prices whose volatility is forecast.
WITH steps AS (
    SELECT *, row_number() OVER history - 1 AS index,
        abs(price - lag(price) OVER history) / lag(price) OVER history AS step
    FROM ${valid_ticks}
    WINDOW history AS (PARTITION BY symbol ORDER BY event_ms, record_id)
), blocks AS (
    SELECT symbol, index // 20 AS block_no, min(event_ms) AS start_ms,
        avg(step) FILTER (index % 20 > 0) AS volatility_score
    FROM steps
    GROUP BY 1, 2
    HAVING count(*) = 20
)
SELECT *, start_ms > (SELECT max(received_ms) FROM stock_prices) - 86400000 AS is_test,
    lag(volatility_score) OVER (PARTITION BY symbol ORDER BY block_no) AS previous_score
FROM blocks
QUALIFY block_no > 0

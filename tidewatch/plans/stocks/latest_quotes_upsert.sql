SELECT symbol, record_id, event_ms, price, bid, ask, exchange_code, market_cap,
    count(*) OVER (PARTITION BY symbol) AS tick_count,
    (sum(volume) OVER (PARTITION BY symbol))::BIGINT AS total_volume
FROM ${valid_ticks}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ms DESC, record_id DESC) = 1

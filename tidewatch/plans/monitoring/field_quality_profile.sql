WITH texts AS (
    SELECT 'stock_prices' AS topic, received_ms, field_name, text
    FROM stock_prices UNPIVOT INCLUDE NULLS (text FOR field_name IN (symbol, exchange_code))
    UNION ALL
    SELECT 'user_events', received_ms, field_name, text
    FROM user_events UNPIVOT INCLUDE NULLS (text FOR field_name IN (
        event_id, user_id, event_type, session_id, page, user_agent, ip_address, country, device
    ))
    UNION ALL
    SELECT 'sensor_readings', received_ms, field_name, text
    FROM (
        SELECT * REPLACE (repeat('x', cardinality(metadata)::INT) AS metadata) FROM sensor_readings
    )
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (sensor_id, sensor_type, place, unit, metadata))
    UNION ALL
    SELECT 'weather_reports', received_ms, 'station_id', station_id FROM weather_reports
), numbers AS (
    SELECT 'stock_prices' AS topic, received_ms, field_name, number
    FROM stock_prices
    UNPIVOT INCLUDE NULLS (number FOR field_name IN (price, volume, event_ms, bid, ask, market_cap))
    UNION ALL
    SELECT 'user_events', received_ms, 'event_ms', event_ms FROM user_events
    UNION ALL
    SELECT 'sensor_readings', received_ms, field_name, number
    FROM sensor_readings
    UNPIVOT INCLUDE NULLS (number FOR field_name IN (reading, event_ms, battery_level))
    UNION ALL
    SELECT 'weather_reports', received_ms, field_name, number
    FROM (
        SELECT *, geo.latitude AS "geo.latitude", geo.longitude AS "geo.longitude"
        FROM weather_reports
    ) UNPIVOT INCLUDE NULLS (number FOR field_name IN (
        temperature, humidity, pressure, wind_speed, wind_direction, event_ms,
        "geo.latitude", "geo.longitude"
    ))
)
SELECT topic, field_name, received_ms // 86400000 * 86400000 AS day_start_ms, count(*) AS records,
    count(*) FILTER (text IS NULL AND number IS NULL) AS null_count,
    count(*) FILTER (text = '' OR number = 0) AS default_count,
    count(*) FILTER (NOT isfinite(number)) AS non_finite_count,
    count(*) FILTER (isfinite(number) AND number < 0) AS negative_count
FROM (FROM texts UNION ALL BY NAME FROM numbers)
GROUP BY 1, 2, 3

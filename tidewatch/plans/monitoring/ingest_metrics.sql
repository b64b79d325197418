WITH lags AS (
    SELECT *, CASE WHEN NOT is_rejected AND event_ms > 0 THEN received_ms - event_ms END AS lag_ms
    FROM ${all_records}
)
SELECT topic, received_ms // 60000 * 60000 AS window_start_ms, wire_format,
    count(*) FILTER (NOT is_rejected) AS accepted,
    count(*) FILTER (is_rejected) AS errors,
    avg(lag_ms) AS mean_lag_ms,
    max(lag_ms) AS max_lag_ms,
    count(*) FILTER (lag_ms > lag_limit_ms) AS high_lag
FROM lags
GROUP BY 1, 2, 3

-- All the lags that the percentiles of each stream and hour are estimated from.
SELECT topic, received_ms // 3600000 * 3600000 AS hour,
    list_sort(list(received_ms - event_ms)) AS lags
FROM ${all_records}
WHERE event_ms > 0
GROUP BY 1, 2

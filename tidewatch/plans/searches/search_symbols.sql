SELECT coalesce(symbol, 'NONE') AS symbol, event_ms // 3600000 * 3600000 AS window_start_ms,
    count(*) AS searches, count(DISTINCT nullif(user_id, '')) AS user_count
FROM ${stock_searches}
GROUP BY 1, 2

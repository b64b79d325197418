WITH episodes AS (
    SELECT * EXCLUDE (peak_rate), peak_rate AS worst_rate FROM ${failure_rate_alerts}
    UNION ALL BY NAME
    SELECT * EXCLUDE (lowest_rate), 'producer_sent_total' AS metric, lowest_rate AS worst_rate
    FROM ${throughput_drop_alerts}
), lives AS (
    SELECT instance_id, metric, max(scraped_ms) AS last_ms
    FROM metric_samples
    WHERE counter_value >= 0
    GROUP BY ALL
)
SELECT CASE metric
        WHEN 'consumer_failed_total' THEN 'CONSUMER_ERROR_RATE'
        WHEN 'producer_failed_total' THEN 'PRODUCER_FAILURE_RATE'
        ELSE 'PRODUCER_THROUGHPUT_DROP' END AS alert_type,
    instance_id, start_ms, fired_ms, end_ms,
    if(last_ms >= end_ms + 30000, end_ms + 30000, NULL) AS resolved_ms, worst_rate
FROM episodes JOIN lives USING (instance_id, metric)

WITH islands AS (
    SELECT *,
        at_ms - 30000 * row_number() OVER (PARTITION BY instance_id, metric ORDER BY at_ms)
            AS island
    FROM ${counter_increases}
    WHERE metric = 'consumer_failed_total' AND increase > 15
        OR metric = 'producer_failed_total' AND increase > 6
)
SELECT instance_id, metric, min(at_ms) AS start_ms, start_ms + 300000 AS fired_ms,
    max(at_ms) AS end_ms, max(increase) / 300 AS peak_rate
FROM islands
GROUP BY instance_id, metric, island
HAVING end_ms >= fired_ms

WITH islands AS (
    SELECT *, at_ms - 30000 * row_number() OVER (PARTITION BY instance_id ORDER BY at_ms) AS island
    FROM ${counter_increases}
    WHERE metric = 'producer_sent_total' AND at_ms >= first_ms + 300000 AND increase < 30000
)
SELECT instance_id, min(at_ms) AS start_ms, start_ms + 600000 AS fired_ms, max(at_ms) AS end_ms,
    min(increase) / 300 AS lowest_rate
FROM islands
GROUP BY instance_id, island
HAVING end_ms >= fired_ms

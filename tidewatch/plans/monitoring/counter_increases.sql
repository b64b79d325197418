-- Each counter's increase over the five minutes before every multiple of 30 seconds in its life.
WITH samples AS (
    SELECT *,
        lag(counter_value) OVER (PARTITION BY instance_id, metric ORDER BY scraped_ms) AS before
    FROM (SELECT DISTINCT * FROM metric_samples WHERE counter_value >= 0)
), moments AS (
    SELECT instance_id, metric, min(scraped_ms) AS first_ms,
        unnest(range((min(scraped_ms) + 29999) // 30000 * 30000, max(scraped_ms) + 1, 30000))
            AS at_ms
    FROM samples
    GROUP BY 1, 2
)
SELECT moments.*,
    sum(CASE WHEN counter_value >= before THEN counter_value - before
        WHEN counter_value < before THEN counter_value ELSE 0 END) AS increase
FROM moments
LEFT JOIN samples ON samples.instance_id = moments.instance_id AND samples.metric = moments.metric
    AND scraped_ms > at_ms - 300000 AND scraped_ms <= at_ms
GROUP BY ALL

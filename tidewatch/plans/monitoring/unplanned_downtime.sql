WITH periods AS (
    SELECT instance_id, greatest(from_ms, first_ms) AS from_ms, least(until_ms, last_ms) AS until_ms
    FROM service_roster,
        (SELECT min(scraped_ms) AS first_ms, max(scraped_ms) AS last_ms FROM metric_samples)
    WHERE instance_id <> '' AND from_ms IS NOT NULL AND first_ms IS NOT NULL
), openings AS (
    SELECT *, from_ms > max(until_ms) OVER (
        PARTITION BY instance_id ORDER BY from_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) IS NOT FALSE AS opens
    FROM periods
    WHERE from_ms < until_ms
), duties AS (
    SELECT instance_id, min(from_ms) AS due_ms, max(until_ms) AS off_ms
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY instance_id ORDER BY from_ms) AS duty
        FROM openings)
    GROUP BY instance_id, duty
), returns AS (
    SELECT instance_id, scraped_ms AS back_ms FROM metric_samples WHERE counter_value IS NOT NULL
    UNION
    SELECT instance_id, NULL FROM duties
), gaps AS (
    SELECT *, lag(back_ms) OVER (PARTITION BY instance_id ORDER BY back_ms NULLS LAST) AS last_up_ms
    FROM returns
)
SELECT instance_id, greatest(due_ms, last_up_ms) AS from_ms, least(off_ms, back_ms) AS until_ms,
    until_ms - from_ms AS down_ms
FROM duties JOIN gaps USING (instance_id)
WHERE down_ms > 60000

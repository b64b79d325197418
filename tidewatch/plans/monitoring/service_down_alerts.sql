WITH lives AS (
    SELECT instance_id, min(scraped_ms) AS first_ms, max(scraped_ms) AS last_ms
    FROM metric_samples
    GROUP BY 1
), returns AS (
    SELECT instance_id, scraped_ms AS back_ms FROM metric_samples WHERE counter_value IS NOT NULL
    UNION
    SELECT instance_id, NULL FROM lives
)
SELECT instance_id,
    lag(back_ms) OVER (PARTITION BY instance_id ORDER BY back_ms NULLS LAST) AS last_up_ms,
    back_ms, coalesce(back_ms, last_ms) - coalesce(last_up_ms, first_ms) AS down_ms
FROM returns JOIN lives USING (instance_id)
QUALIFY down_ms > 60000

SELECT topic, subject AS hot_key, count(*) AS estimated_records,
    (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS total_records
FROM ${all_records}
WHERE subject <> ''
GROUP BY 1, 2
QUALIFY 100 * estimated_records >= total_records

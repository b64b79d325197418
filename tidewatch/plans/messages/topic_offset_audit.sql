WITH offsets AS (
    SELECT topic, partition_no, offset_no, count(*) AS deliveries,
        lead(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) - offset_no - 1
            AS gap
    FROM topic_messages
    GROUP BY 1, 2, 3
)
SELECT topic, partition_no, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
    min(offset_no) AS first_offset,
    max(offset_no) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    coalesce(max(gap), 0) AS longest_gap,
    min(offset_no + 1) FILTER (gap IS DISTINCT FROM 0) AS resume_offset
FROM offsets
GROUP BY 1, 2

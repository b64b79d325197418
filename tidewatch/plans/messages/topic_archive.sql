SELECT topic, partition_no, received_ms // 86400000 * 86400000 AS day_start_ms,
    count(*) AS messages,
    count(*) FILTER (payload IS NULL) AS null_payloads,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    min(offset_no) AS first_offset,
    max(offset_no) AS last_offset
FROM (SELECT DISTINCT * FROM topic_messages)
GROUP BY 1, 2, 3

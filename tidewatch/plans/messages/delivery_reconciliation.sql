WITH sent AS (
    SELECT topic, partition_no, offset_no, count(DISTINCT send_id) AS acks,
        min(sent_ms) AS first_sent_ms
    FROM publish_log
    WHERE outcome = 'ACKED' AND partition_no IS NOT NULL AND offset_no IS NOT NULL
    GROUP BY 1, 2, 3
), got AS (
    SELECT topic, partition_no, offset_no, count(*) AS deliveries, min(received_ms) AS received_ms
    FROM topic_messages
    GROUP BY 1, 2, 3
)
SELECT topic, partition_no, offset_no,
    CASE WHEN deliveries IS NULL THEN 'LOST' WHEN acks IS NULL THEN 'UNACKNOWLEDGED'
        WHEN acks > 1 THEN 'CLAIMED_TWICE' WHEN deliveries > 1 THEN 'REDELIVERED' END AS problem,
    coalesce(acks, 0) AS acks, coalesce(deliveries, 0) AS deliveries, first_sent_ms, received_ms
FROM sent FULL JOIN got USING (topic, partition_no, offset_no)
WHERE problem IS NOT NULL

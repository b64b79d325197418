-- The points that behaviour clusters are found among.
SELECT user_id, count(*) AS event_count,
    ln(1 + count(*) FILTER (event_type = 'PAGE_VIEW')) AS views,
    ln(1 + count(*) FILTER (event_type = 'CLICK')) AS clicks,
    ln(1 + count(*) FILTER (event_type = 'SEARCH')) AS searches,
    ln(1 + count(*) FILTER (event_type = 'ADD_TO_CART')) AS carts,
    ln(1 + count(*) FILTER (event_type = 'PURCHASE')) AS purchases,
    CASE WHEN purchases > 0 THEN 'CUSTOMER'
        WHEN event_count > 10 THEN 'HIGH_ENGAGEMENT'
        WHEN event_count > 3 THEN 'MEDIUM_ENGAGEMENT'
        ELSE 'LOW_ENGAGEMENT' END AS rule_segment
FROM user_events
WHERE user_id <> '' AND event_type IS NOT NULL AND event_ms > 0
GROUP BY user_id

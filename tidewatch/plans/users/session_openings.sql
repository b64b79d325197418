-- The sessions that the propensity model scores, with the cart additions in their opening.
SELECT session_id, start_ms, is_converted AS purchased,
    start_ms > (SELECT max(received_ms) FROM user_events) - 86400000 AS is_test,
    len(list_filter(conversion_path[1:3], lambda step: step = 'ADD_TO_CART')) AS carts
FROM ${user_sessions}
WHERE total_events >= 3 AND NOT list_contains(conversion_path[1:3], 'PURCHASE')

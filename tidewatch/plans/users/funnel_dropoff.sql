WITH viewed AS (
    SELECT *, min(step_no) FILTER (event_type = 'PAGE_VIEW') OVER session AS view_step
    FROM ${events_in_sessions}
    WINDOW session AS (PARTITION BY session_id, start_ms)
), carted AS (
    SELECT *,
        min(step_no) FILTER (event_type = 'ADD_TO_CART' AND step_no > view_step) OVER session
            AS cart_step
    FROM viewed
    WINDOW session AS (PARTITION BY session_id, start_ms)
), sessions AS (
    SELECT start_ms // 86400000 * 86400000 AS day_start_ms,
        coalesce(first(country ORDER BY step_no), '') AS country,
        coalesce(first(device ORDER BY step_no), '') AS device,
        min(view_step) AS view_step,
        min(cart_step) AS cart_step,
        min(step_no) FILTER (event_type = 'PURCHASE' AND step_no > cart_step) AS purchase_step
    FROM carted
    GROUP BY session_id, start_ms
)
SELECT day_start_ms, country, device, count(*) AS sessions, count(view_step) AS viewed,
    count(cart_step) AS carted, count(purchase_step) AS purchased,
    count(purchase_step) / nullif(count(view_step), 0) AS conversion_rate
FROM sessions
GROUP BY 1, 2, 3

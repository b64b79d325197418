WITH steps AS (
    SELECT *, lag(event_type) OVER (session ORDER BY step_no) AS previous_type,
        min(step_no) FILTER (event_type = 'PURCHASE') OVER session AS purchase_step
    FROM ${events_in_sessions}
    WINDOW session AS (PARTITION BY session_id, start_ms)
), journeys AS (
    SELECT string_agg(event_type, '>' ORDER BY step_no) AS journey,
        (max(event_ms) - start_ms) / 1000 AS seconds
    FROM steps
    WHERE step_no <= purchase_step AND event_type IS DISTINCT FROM previous_type
    GROUP BY session_id, start_ms
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, journey))::INT AS rank_no, journey,
    count(*) AS sessions, count(*) / sum(count(*)) OVER () AS session_share,
    avg(seconds) AS mean_seconds
FROM journeys
GROUP BY journey
QUALIFY rank_no <= 20

WITH RECURSIVE steps AS (
    SELECT split_part(coalesce(page, ''), '?', 1) AS page_path, step_no,
        lead(split_part(coalesce(page, ''), '?', 1)) OVER (session ORDER BY step_no) AS next_path,
        min(step_no) FILTER (event_type = 'PURCHASE') OVER session AS purchase_step
    FROM ${events_in_sessions}
    WINDOW session AS (PARTITION BY session_id, start_ms)
), page_moves AS MATERIALIZED (
    SELECT page_path, next_path, coalesce(step_no + 1 = purchase_step, false) AS succeeds
    FROM steps
    WHERE purchase_step IS NULL OR step_no < purchase_step
), chances AS (
    SELECT 1 AS horizon, page_path, count(*) AS moves, avg(succeeds::INT) AS direct_chance,
        direct_chance AS purchase_chance
    FROM page_moves
    GROUP BY page_path
    UNION ALL
    SELECT (SELECT max(horizon) + 1 FROM chances), move.page_path, count(*), avg(succeeds::INT),
        avg(if(succeeds, 1, coalesce(target.purchase_chance, 0)))
    FROM page_moves AS move
    LEFT JOIN chances AS target ON target.page_path = move.next_path
    WHERE (SELECT max(horizon) FROM chances) < 10
    GROUP BY move.page_path
)
SELECT * EXCLUDE (horizon) FROM chances WHERE horizon = 10

WITH averages AS (
    SELECT record_id, minute_ms - back * 60000 AS window_start_ms, symbol, event_ms,
        row_number() OVER so_far AS tick_no,
        avg(price) OVER so_far AS current_average,
        coalesce(avg(price) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS previous_average
    FROM ${valid_ticks}, range(5) AS hops(back)
    WINDOW so_far AS (PARTITION BY symbol, minute_ms - back * 60000 ORDER BY event_ms, record_id)
)
SELECT *,
    if(tick_no = 1, 0, 100 * (current_average - previous_average) / previous_average)
        AS change_percent
FROM averages

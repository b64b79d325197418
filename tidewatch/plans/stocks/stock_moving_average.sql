WITH placed AS (
    SELECT *, minute_ms - back * 60000 AS window_start_ms,
        row_number() OVER (
            PARTITION BY symbol, minute_ms - back * 60000 ORDER BY event_ms DESC, record_id DESC
        ) AS from_last
    FROM ${valid_ticks}, range(5) AS hops(back)
), averages AS (
    SELECT symbol, window_start_ms, count(*) AS tick_count, avg(price) AS current_average,
        coalesce(avg(price) FILTER (from_last > 1), 0) AS previous_average
    FROM placed
    GROUP BY ALL
)
SELECT *,
    if(previous_average = 0, 0, 100 * (current_average - previous_average) / previous_average)
        AS change_percent
FROM averages

WITH searched AS (
    SELECT symbol, event_ms // 60000 AS minute, count(*) AS searches
    FROM ${stock_searches}
    WHERE received_ms - event_ms <= 86400000
    GROUP BY 1, 2
), traded AS (
    SELECT symbol, event_ms // 60000 AS minute, sum(volume) AS volume
    FROM ${valid_ticks}
    WHERE NOT is_late
    GROUP BY 1, 2
), spans AS (
    SELECT symbol, min(minute) AS first_minute, max(minute) AS last_minute
    FROM searched FULL JOIN traded USING (symbol, minute)
    GROUP BY symbol
    HAVING count(searches) > 0 AND count(volume) > 0
), minutes AS (
    SELECT symbol, minute, coalesce(searches, 0) AS searches, coalesce(volume, 0) AS volume
    FROM (SELECT symbol, unnest(range(first_minute, last_minute + 1)) AS minute FROM spans)
    LEFT JOIN searched USING (symbol, minute)
    LEFT JOIN traded USING (symbol, minute)
), pairs AS (
    SELECT now.symbol, shift, if(later.volume IS NULL, NULL, now.searches) AS searches, later.volume
    FROM (SELECT *, unnest(range(-2, 3)) AS shift FROM minutes) AS now
    LEFT JOIN minutes AS later ON later.symbol = now.symbol AND later.minute = now.minute + shift
)
SELECT symbol, shift::INT AS shift_minutes, count(volume) AS minute_pairs,
    CASE WHEN min(searches) < max(searches) AND min(volume) < max(volume)
        THEN corr(searches, volume) END AS correlation
FROM pairs
GROUP BY 1, 2

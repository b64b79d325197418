-- The search events, each with the first watched symbol that its page contains.
SELECT *,
    list_filter(
        ['AAPL', 'GOOGL', 'MSFT', 'AMZN', 'TSLA', 'META', 'NVDA', 'NFLX'],
        lambda watched: contains(upper(page), watched)
    )[1] AS symbol
FROM user_events
WHERE event_type = 'SEARCH' AND event_ms > 0

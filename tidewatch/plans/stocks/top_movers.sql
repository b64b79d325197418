WITH moves AS (
    SELECT window_start_ms, symbol, open_price AS first_price, close_price AS last_price,
        ((close_price - open_price) / open_price) * 100 AS change_percent,
        if(close_price > open_price, 'GAINER', 'LOSER') AS side
    FROM ${symbol_minute_bars}
    WHERE close_price <> open_price
)
SELECT window_start_ms, side,
    (row_number() OVER ranking)::INT AS rank_no, symbol, first_price, last_price, change_percent
FROM moves
WINDOW ranking AS (PARTITION BY window_start_ms, side ORDER BY abs(change_percent) DESC, symbol)
QUALIFY rank_no <= 3

WITH feed_rows AS (
    SELECT exchange, symbol, 'trade' AS feed FROM trades
    UNION ALL SELECT exchange, symbol, 'book' FROM books
    UNION ALL SELECT exchange, symbol, 'ticker' FROM tickers
),
misses AS (
    SELECT f.* FROM feed_rows f
    WHERE NOT EXISTS (SELECT 1 FROM symbol_aliases a WHERE a.symbol <> '' AND a.exchange = f.exchange AND a.symbol = upper(f.symbol))
)
SELECT exchange, symbol, count(*) FILTER (WHERE feed = 'trade') AS trade_rows,
       count(*) FILTER (WHERE feed = 'book') AS book_rows, count(*) FILTER (WHERE feed = 'ticker') AS ticker_rows
FROM misses GROUP BY exchange, symbol

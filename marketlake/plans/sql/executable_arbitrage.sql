WITH {{latest_books}},
levels AS (
    SELECT start_ms, standard_symbol, exchange, 'ask' AS side, unnest(asks, recursive := true) FROM latest
    UNION ALL
    SELECT start_ms, standard_symbol, exchange, 'bid', unnest(bids, recursive := true) FROM latest
),
depth AS (
    SELECT *, sum(volume) OVER (PARTITION BY start_ms, standard_symbol, exchange, side
                                ORDER BY CASE side WHEN 'ask' THEN price ELSE -price END, volume
                                ROWS UNBOUNDED PRECEDING) AS upto
    FROM levels WHERE price > 0 AND volume > 0
),
fees AS (
    SELECT b.exchange AS buy_exchange, s.exchange AS sell_exchange,
           coalesce(fb.taker, 0.1) + coalesce(fs.taker, 0.1) + coalesce(fs.withdrawal, 0.0) * 100 AS total_fees_percent
    FROM (SELECT DISTINCT exchange FROM latest) b CROSS JOIN (SELECT DISTINCT exchange FROM latest) s
    LEFT JOIN exchange_fees fb ON fb.exchange = b.exchange LEFT JOIN exchange_fees fs ON fs.exchange = s.exchange
    WHERE b.exchange <> s.exchange
),
slices AS (
    SELECT a.standard_symbol, a.start_ms, buy_exchange, sell_exchange, total_fees_percent, a.price AS ask, b.price AS bid,
           least(a.upto, b.upto) - greatest(a.upto - a.volume, b.upto - b.volume) AS amount
    FROM fees JOIN depth a ON a.exchange = buy_exchange AND a.side = 'ask'
    JOIN depth b ON b.exchange = sell_exchange AND b.side = 'bid' AND b.start_ms = a.start_ms
                    AND b.standard_symbol = a.standard_symbol
    WHERE least(a.upto, b.upto) > greatest(a.upto - a.volume, b.upto - b.volume)
      AND (b.price - a.price) / a.price * 100 - total_fees_percent > 0.5
)
SELECT standard_symbol, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 10000) AS window_end, buy_exchange,
       sell_exchange, sum(amount) AS volume, sum(amount * ask) AS buy_value, sum(amount * bid) AS sell_value,
       total_fees_percent,
       (sum(amount * bid) - sum(amount * ask)) / sum(amount * ask) * 100 - total_fees_percent AS net_profit_percent
FROM slices GROUP BY standard_symbol, start_ms, buy_exchange, sell_exchange, total_fees_percent HAVING sum(amount) >= 1

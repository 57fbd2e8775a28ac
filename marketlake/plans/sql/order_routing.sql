WITH {{latest_books}},
asks AS (SELECT start_ms, standard_symbol, exchange, unnest(asks, recursive := true) FROM latest),
priced AS (
    SELECT a.*, a.price * (1 + CASE WHEN f.exchange IS NULL THEN 0.1 ELSE f.taker END / 100) AS full_price
    FROM asks a LEFT JOIN exchange_fees f ON f.exchange = a.exchange WHERE a.price > 0 AND a.volume > 0
),
orders AS (SELECT * FROM priced CROSS JOIN (VALUES (1000.0::DOUBLE), (10000.0), (100000.0)) AS v(order_value)),
running AS (
    SELECT *, full_price * volume AS cost,
           sum(full_price * volume) OVER (PARTITION BY start_ms, standard_symbol, order_value
                                          ORDER BY full_price, exchange, volume ROWS UNBOUNDED PRECEDING) AS upto,
           sum(full_price * volume) OVER (PARTITION BY start_ms, standard_symbol, order_value, exchange
                                          ORDER BY full_price, volume ROWS UNBOUNDED PRECEDING) AS upto_alone,
           sum(full_price * volume) OVER (PARTITION BY start_ms, standard_symbol, order_value) AS offered
    FROM orders
)
SELECT standard_symbol, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 10000) AS window_end, order_value, exchange,
       sum(greatest(least(order_value - (upto - cost), cost), 0) / full_price) AS volume,
       sum(greatest(least(order_value - (upto - cost), cost), 0)) AS cost,
       CASE WHEN sum(cost) >= order_value
            THEN sum(greatest(least(order_value - (upto_alone - cost), cost), 0) / full_price) END AS single_volume
FROM running WHERE offered >= order_value GROUP BY standard_symbol, start_ms, order_value, exchange

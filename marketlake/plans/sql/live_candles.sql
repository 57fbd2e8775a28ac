WITH {{silver_trades}},
lengths AS (SELECT * FROM (VALUES ('1 minute', 60000), ('5 minutes', 300000), ('15 minutes', 900000), ('1 hour', 3600000))
            AS v(window_duration, ms)),
placed AS (SELECT s.*, window_duration, ms, "timestamp" // ms * ms AS start_ms FROM silver s CROSS JOIN lengths
           WHERE "timestamp" IS NOT NULL),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY standard_symbol, exchange, window_duration, start_ms
                                 ORDER BY "timestamp", trade_id NULLS FIRST, kafka_timestamp, price) AS place
    FROM placed
)
SELECT standard_symbol, exchange, window_duration, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + ms) AS window_end,
       arg_min(price, place) AS open, max(price) AS high, min(price) AS low, arg_max(price, place) AS close,
       sum(volume) AS total_volume, count(*) AS num_trades,
       start_ms + ms <= (SELECT max("timestamp") FROM silver) - 30000 AS is_final
FROM ordered GROUP BY standard_symbol, exchange, window_duration, start_ms, ms

WITH {{silver_trades}},
received AS (
    SELECT *, coalesce(kafka_timestamp < TIMESTAMP '2024-03-05 00:00:00', false) AS early
    FROM silver WHERE "timestamp" IS NOT NULL
),
history AS (SELECT max("timestamp") - 30000 AS cutoff FROM received WHERE early),
bucketed AS (
    SELECT *, "timestamp" // 30000 * 30000 - k * 30000 AS ws FROM received, (VALUES (0), (1)) AS shifts(k)
)
SELECT standard_symbol, exchange, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end,
       '1 minute' AS window_duration,
       sum(price * volume) / nullif(sum(volume), 0) AS vwap,
       sum(volume) AS total_volume, sum(price * volume) AS total_value, count(*) AS num_trades,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price, stddev_samp(price) AS std_dev_price
FROM bucketed, history WHERE early OR cutoff IS NULL OR ws + 60000 > cutoff
GROUP BY standard_symbol, exchange, ws

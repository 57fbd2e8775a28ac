WITH {{silver_trades}},
bucketed AS (
    SELECT *, "timestamp" // 30000 * 30000 - k * 30000 AS ws
    FROM silver, (VALUES (0), (1)) AS shifts(k) WHERE "timestamp" IS NOT NULL
)
SELECT standard_symbol, exchange, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end,
       '1 minute' AS window_duration,
       sum(price * volume) / nullif(sum(volume), 0) AS vwap,
       sum(volume) AS total_volume, sum(price * volume) AS total_value, count(*) AS num_trades,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price, stddev_samp(price) AS std_dev_price
FROM bucketed GROUP BY standard_symbol, exchange, ws

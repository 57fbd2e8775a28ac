WITH {{silver_trades}},
bucketed AS (
    SELECT *, "timestamp" // 10000 * 10000 AS ws FROM silver WHERE "timestamp" IS NOT NULL
)
SELECT standard_symbol, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price, count(*) AS num_quotes,
       max(price) - min(price) AS spread,
       (max(price) - min(price)) / nullif(min(price), 0) * 100 AS spread_percent
FROM bucketed GROUP BY standard_symbol, ws

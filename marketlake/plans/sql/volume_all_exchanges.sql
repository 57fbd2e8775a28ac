WITH {{silver_trades}},
bucketed AS (
    SELECT *, "timestamp" // 60000 * 60000 AS ws FROM silver WHERE "timestamp" IS NOT NULL
)
SELECT standard_symbol, exchange, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end,
       sum(volume) AS total_volume,
       sum(CASE WHEN side = 'buy' THEN volume ELSE 0.0 END) AS buy_volume,
       sum(CASE WHEN side = 'sell' THEN volume ELSE 0.0 END) AS sell_volume,
       count(*) AS num_trades
FROM bucketed GROUP BY GROUPING SETS ((ws, standard_symbol, exchange), (ws, standard_symbol))

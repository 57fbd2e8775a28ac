WITH {{silver_trades}},
bucketed AS (
    SELECT *, "timestamp" // 30000 * 30000 - k * 30000 AS ws
    FROM silver, (VALUES (0), (1)) AS shifts(k) WHERE "timestamp" IS NOT NULL
),
bars AS (
    SELECT standard_symbol, exchange, ws, sum(volume) AS total_volume,
           sum(CASE WHEN side = 'buy' THEN volume ELSE 0.0 END) AS buy_volume,
           sum(CASE WHEN side = 'sell' THEN volume ELSE 0.0 END) AS sell_volume,
           count(*) AS num_trades
    FROM bucketed GROUP BY ALL
)
SELECT standard_symbol, exchange, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end,
       '1 minute' AS window_duration, total_volume, buy_volume, sell_volume, num_trades,
       CASE WHEN sum(total_volume) OVER w > 0 THEN 100.0 * total_volume / sum(total_volume) OVER w ELSE 0.0 END
         AS exchange_market_share,
       CAST(dense_rank() OVER (PARTITION BY ws, standard_symbol ORDER BY total_volume DESC) AS INTEGER) AS volume_rank
FROM bars
WINDOW w AS (PARTITION BY ws, standard_symbol)

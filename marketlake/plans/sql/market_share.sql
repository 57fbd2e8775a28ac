WITH {{silver_trades}},
bars AS (
    SELECT standard_symbol, exchange, "timestamp" // 60000 * 60000 AS ws, sum(volume) AS total_volume
    FROM silver WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT standard_symbol, exchange, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, total_volume,
       sum(total_volume) OVER (PARTITION BY ws, standard_symbol) AS symbol_volume,
       CASE WHEN sum(total_volume) OVER (PARTITION BY ws, standard_symbol) > 0
            THEN 100.0 * total_volume / sum(total_volume) OVER (PARTITION BY ws, standard_symbol) ELSE 0.0 END
         AS exchange_market_share
FROM bars

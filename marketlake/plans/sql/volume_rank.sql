WITH {{silver_trades}},
bars AS (
    SELECT standard_symbol, exchange, "timestamp" // 60000 * 60000 AS ws, sum(volume) AS total_volume
    FROM silver WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT standard_symbol, exchange, epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, total_volume,
       CAST(dense_rank() OVER (PARTITION BY ws, standard_symbol ORDER BY total_volume DESC) AS INTEGER) AS volume_rank
FROM bars

WITH {{silver_trades}},
settings(len_ms, slide_ms, label) AS (
    VALUES (60000, 30000, '1 minute'), (300000, 60000, '5 minutes'),
           (900000, 300000, '15 minutes'), (3600000, 900000, '1 hour')
),
bucketed AS (
    SELECT s.*, st.label, st.len_ms, "timestamp" // st.slide_ms * st.slide_ms - k.k * st.slide_ms AS ws
    FROM silver s, settings st, range(0, 5) AS k(k)
    WHERE "timestamp" IS NOT NULL AND k.k < st.len_ms // st.slide_ms
),
bars AS (
    SELECT standard_symbol, exchange, ws, len_ms, label, sum(volume) AS total_volume,
           sum(CASE WHEN side = 'buy' THEN volume ELSE 0.0 END) AS buy_volume,
           sum(CASE WHEN side = 'sell' THEN volume ELSE 0.0 END) AS sell_volume,
           count(*) AS num_trades
    FROM bucketed GROUP BY ALL
)
SELECT standard_symbol, exchange, epoch_ms(ws) AS window_start, epoch_ms(ws + len_ms) AS window_end,
       label AS window_duration, total_volume, buy_volume, sell_volume, num_trades,
       CASE WHEN sum(total_volume) OVER w > 0 THEN 100.0 * total_volume / sum(total_volume) OVER w ELSE 0.0 END
         AS exchange_market_share,
       CAST(dense_rank() OVER (PARTITION BY label, ws, standard_symbol ORDER BY total_volume DESC) AS INTEGER)
         AS volume_rank
FROM bars
WINDOW w AS (PARTITION BY label, ws, standard_symbol)

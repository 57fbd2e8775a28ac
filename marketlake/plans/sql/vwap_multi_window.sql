WITH {{silver_trades}},
settings(len_ms, slide_ms, label) AS (
    VALUES (60000, 30000, '1 minute'), (300000, 60000, '5 minutes'),
           (900000, 300000, '15 minutes'), (3600000, 900000, '1 hour')
),
bucketed AS (
    SELECT s.*, st.label, st.len_ms, "timestamp" // st.slide_ms * st.slide_ms - k.k * st.slide_ms AS ws
    FROM silver s, settings st, range(0, 5) AS k(k)
    WHERE "timestamp" IS NOT NULL AND k.k < st.len_ms // st.slide_ms
)
SELECT standard_symbol, exchange, epoch_ms(ws) AS window_start, epoch_ms(ws + len_ms) AS window_end,
       label AS window_duration,
       sum(price * volume) / nullif(sum(volume), 0) AS vwap,
       sum(volume) AS total_volume, sum(price * volume) AS total_value, count(*) AS num_trades,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price, stddev_samp(price) AS std_dev_price
FROM bucketed GROUP BY standard_symbol, exchange, ws, len_ms, label

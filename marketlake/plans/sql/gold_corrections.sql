WITH {{silver_trades}},
timed AS (SELECT *, date_trunc('minute', kafka_timestamp) AS minute FROM silver WHERE "timestamp" IS NOT NULL),
marks AS (SELECT minute, max(max("timestamp")) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - 30000 AS watermark FROM timed GROUP BY minute),
pairs AS (
    SELECT t.*, start_ms, coalesce(start_ms + 60000 <= m.watermark, false) AS late
    FROM timed t JOIN marks m USING (minute),
         LATERAL (SELECT ("timestamp" // 30000 - k) * 30000 AS start_ms FROM (VALUES (0), (1)) AS v(k)) AS w
)
SELECT standard_symbol, exchange, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + 60000) AS window_end,
       count(*) FILTER (late) AS late_trades,
       CASE WHEN sum(volume) FILTER (NOT late) > 0
            THEN sum(price * volume) FILTER (NOT late) / sum(volume) FILTER (NOT late) END AS old_vwap,
       sum(volume) FILTER (NOT late) AS old_volume,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) END AS vwap, sum(volume) AS total_volume,
       count(*) AS num_trades, CASE WHEN bool_and(late) THEN 'inserted' ELSE 'updated' END AS origin
FROM pairs GROUP BY standard_symbol, exchange, start_ms HAVING bool_or(late)

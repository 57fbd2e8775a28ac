SELECT exchange, date_trunc('hour', kafka_timestamp) AS hour_start, count(*) AS "rows",
       max(epoch_ms(kafka_timestamp) - "timestamp") AS max_lag_ms,
       count(*) FILTER (WHERE epoch_ms(kafka_timestamp) - "timestamp" > 30000) AS late_30s,
       count(*) FILTER (WHERE epoch_ms(kafka_timestamp) - "timestamp" > 600000) AS late_600s
FROM trades WHERE "timestamp" IS NOT NULL GROUP BY ALL

WITH ref AS (SELECT max(kafka_timestamp) AS as_of FROM trades),
latest AS (SELECT exchange, symbol, max("timestamp") AS ms FROM trades GROUP BY exchange, symbol)
SELECT exchange, symbol, epoch_ms(ms) AS latest_event,
       (epoch_us(as_of) - ms * 1000) / 1000000.0 AS lag_seconds,
       coalesce((epoch_us(as_of) - ms * 1000) / 1000000.0 <= 60, false) AS passed
FROM latest, ref

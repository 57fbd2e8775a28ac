SELECT type, symbol, price, volume, "timestamp", side, trade_id, exchange, ingestion_timestamp, raw_message,
       min(kafka_timestamp) AS kafka_timestamp
FROM trades GROUP BY ALL

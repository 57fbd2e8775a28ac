SELECT DISTINCT type, symbol, price, volume, "timestamp", side, trade_id, exchange, ingestion_timestamp, raw_message
FROM trades

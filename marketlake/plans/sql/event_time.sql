SELECT exchange, symbol, trade_id, "timestamp", epoch_ms("timestamp") AS event_time FROM trades

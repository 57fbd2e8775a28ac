SELECT load_id, load_ts, exchange, symbol, last_price, best_bid, best_ask, volume_24h, event_time FROM ticker_snapshots

SELECT symbol, exchange, last_price, open_price, high_price, low_price, volume, best_bid, best_ask, vwap, "timestamp",
       num_trades, kafka_timestamp
FROM tickers WHERE symbol IS NOT NULL AND last_price IS NOT NULL

WITH {{best_price}}
SELECT trading_pair, window_start, window_end, buy_exchange, buy_price, buy_volume, sell_exchange, sell_price, sell_volume
FROM best

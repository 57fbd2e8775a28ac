WITH {{best_price}}
SELECT trading_pair, window_start, window_end, buy_exchange, buy_price, sell_exchange, sell_price, spread_absolute,
       spread_percent, buy_fee_percent, sell_fee_percent, withdrawal_fee, total_fees_percent, net_profit_percent,
       min_volume, 'monitor' AS recommended_action
FROM net_rows WHERE passes

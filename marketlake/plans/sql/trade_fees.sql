WITH {{best_price}}
SELECT trading_pair, window_start, buy_exchange, sell_exchange, spread_percent, buy_fee_percent, sell_fee_percent,
       withdrawal_fee, total_fees_percent
FROM fee_rows

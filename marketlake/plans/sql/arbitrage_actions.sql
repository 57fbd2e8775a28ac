WITH {{best_price}}
SELECT trading_pair, window_start, window_end, buy_exchange, sell_exchange, spread_percent,
       spread_percent AS estimated_profit_percent, net_profit_percent, min_volume,
       CASE WHEN NOT passes THEN 'ignore' WHEN net_profit_percent >= 1.0 THEN 'execute' ELSE 'monitor' END
         AS recommended_action
FROM net_rows

WITH {{silver_books}}
SELECT standard_symbol, exchange, bid_price, ask_price, spread_absolute, spread_percent, bid_depth, ask_depth,
       total_depth, depth_imbalance, liquidity_score, orderbook_levels, "timestamp", "timestamp" AS window_start,
       "timestamp" AS window_end
FROM book_metrics

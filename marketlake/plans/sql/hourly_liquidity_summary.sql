WITH {{silver_books}}
SELECT standard_symbol, exchange, epoch_ms(ts_ms // 3600000 * 3600000) AS window_start,
       epoch_ms(ts_ms // 3600000 * 3600000 + 3600000) AS window_end, count(*) AS books,
       avg(spread_percent) AS avg_spread_percent, avg(total_depth) AS avg_total_depth,
       avg(depth_imbalance) AS avg_depth_imbalance, max(liquidity_score) AS max_liquidity_score,
       count(*) FILTER (WHERE spread_absolute < 0) AS crossed_books
FROM book_metrics WHERE (snapshot IS NULL OR snapshot) AND ts_ms IS NOT NULL
GROUP BY standard_symbol, exchange, ts_ms // 3600000

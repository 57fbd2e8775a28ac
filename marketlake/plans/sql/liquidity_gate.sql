WITH {{best_price}},
{{silver_books}},
leg AS (
    SELECT standard_symbol, exchange, ts_ms // 10000 * 10000 AS ws,
           arg_max(liquidity_score, (ts_ms, liquidity_score)) AS score
    FROM book_metrics WHERE (snapshot IS NULL OR snapshot) AND ts_ms IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT n.*, lb.score AS buy_liquidity_score, ls.score AS sell_liquidity_score
    FROM net_rows n
    LEFT JOIN leg lb ON lb.ws = n.ws AND lb.standard_symbol IS NOT DISTINCT FROM n.trading_pair AND lb.exchange = n.buy_exchange
    LEFT JOIN leg ls ON ls.ws = n.ws AND ls.standard_symbol IS NOT DISTINCT FROM n.trading_pair AND ls.exchange = n.sell_exchange
    WHERE n.passes
)
SELECT trading_pair, window_start, buy_exchange, sell_exchange, net_profit_percent, buy_liquidity_score,
       sell_liquidity_score, true AS liquidity_check_passed
FROM scored WHERE buy_liquidity_score >= 0.5 AND sell_liquidity_score >= 0.5

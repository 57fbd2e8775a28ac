book_lookup AS (
    SELECT DISTINCT exchange AS a_ex, symbol AS a_sym, standard_symbol AS a_std
    FROM symbol_aliases WHERE symbol <> ''
    UNION ALL
    SELECT DISTINCT exchange, '', CAST(NULL AS VARCHAR) FROM symbol_aliases
),
sbooks AS (
    SELECT b.*, b.symbol AS original_symbol,
           CASE WHEN b.symbol IS NULL THEN NULL WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE b.symbol END AS standard_symbol
    FROM books b LEFT JOIN book_lookup l ON b.exchange = l.a_ex AND upper(b.symbol) = l.a_sym
    WHERE b.symbol IS NOT NULL AND (b.bids IS NOT NULL OR b.asks IS NOT NULL)
),
book_base AS (
    SELECT standard_symbol, exchange, snapshot, "timestamp" AS ts_ms,
           bids[1].price AS bid_price, asks[1].price AS ask_price,
           CASE WHEN bids IS NULL THEN NULL ELSE coalesce(list_sum(list_transform(bids[1:10], lambda x: x.volume)), 0.0) END AS bid_depth,
           CASE WHEN asks IS NULL THEN NULL ELSE coalesce(list_sum(list_transform(asks[1:10], lambda x: x.volume)), 0.0) END AS ask_depth,
           CAST(coalesce(len(bids), 0) + coalesce(len(asks), 0) AS INTEGER) AS orderbook_levels
    FROM sbooks
),
book_metrics AS (
    SELECT standard_symbol, exchange, snapshot, ts_ms, bid_price, ask_price, ask_price - bid_price AS spread_absolute,
           CASE WHEN bid_price > 0 THEN (ask_price - bid_price) / bid_price * 100 ELSE 0.0 END AS spread_percent,
           bid_depth, ask_depth, bid_depth + ask_depth AS total_depth,
           CASE WHEN bid_depth + ask_depth > 0 THEN (bid_depth - ask_depth) / (bid_depth + ask_depth) ELSE 0.0 END AS depth_imbalance,
           CASE WHEN (CASE WHEN bid_price > 0 THEN (ask_price - bid_price) / bid_price * 100 ELSE 0.0 END) > 0
                THEN (bid_depth + ask_depth) / ((ask_price - bid_price) / bid_price * 100) ELSE 0.0 END AS liquidity_score,
           orderbook_levels, epoch_ms(ts_ms) AS "timestamp"
    FROM book_base
)

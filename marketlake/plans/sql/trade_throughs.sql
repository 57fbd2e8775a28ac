WITH {{silver_trades}},
offers AS (
    SELECT exchange, symbol, "timestamp", bid, ask FROM quotes
    UNION ALL SELECT exchange, symbol, "timestamp", best_bid, best_ask FROM tickers
),
named AS (
    SELECT o.*, CASE WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE o.symbol END AS standard_symbol
    FROM offers o LEFT JOIN alias_lookup l ON o.exchange = l.a_ex AND upper(o.symbol) = l.a_sym
    WHERE bid IS NOT NULL AND ask IS NOT NULL AND symbol IS NOT NULL AND "timestamp" IS NOT NULL
),
best AS (
    SELECT * FROM named WHERE standard_symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exchange, standard_symbol, "timestamp" ORDER BY bid DESC, ask) = 1
),
asked AS (
    SELECT s.*, e.quote_exchange FROM silver s JOIN (SELECT DISTINCT exchange AS quote_exchange FROM best) e
    ON s.exchange <> e.quote_exchange WHERE price > 0 AND side IN ('buy', 'sell') AND "timestamp" IS NOT NULL
),
met AS (
    SELECT a.*, b."timestamp" AS quoted, CASE a.side WHEN 'buy' THEN b.ask ELSE b.bid END AS better_price
    FROM asked a ASOF JOIN best b ON a.quote_exchange = b.exchange AND a.standard_symbol = b.standard_symbol
                                     AND a."timestamp" >= b."timestamp"
)
SELECT standard_symbol, exchange, event_time, side, price, volume, quote_exchange, epoch_ms(quoted) AS quote_time,
       better_price, abs(price - better_price) / price * 100 AS saving_percent
FROM met WHERE "timestamp" - quoted <= 10000 AND CASE side WHEN 'buy' THEN better_price < price ELSE better_price > price END

WITH {{alias_lookup}},
named AS (
    SELECT t.*, CASE WHEN t.symbol IS NULL THEN NULL WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE t.symbol END AS standard_symbol
    FROM trades t LEFT JOIN alias_lookup l ON t.exchange = l.a_ex AND upper(t.symbol) = l.a_sym
)
SELECT exchange, symbol, standard_symbol, trade_id, "timestamp", price, volume FROM named
WHERE standard_symbol IN ('BTC/USD', 'ETH/USD', 'BNB/USD', 'SOL/USD', 'XRP/USD')

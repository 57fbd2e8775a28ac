WITH {{alias_lookup}}
SELECT t.exchange, t.symbol AS original_symbol, t.trade_id,
       CASE WHEN t.symbol IS NULL THEN NULL WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE t.symbol END AS standard_symbol
FROM trades t LEFT JOIN alias_lookup l ON t.exchange = l.a_ex AND upper(t.symbol) = l.a_sym

WITH {{alias_lookup}}
SELECT CASE WHEN t.symbol IS NULL THEN NULL WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE t.symbol END AS standard_symbol,
       t.symbol AS original_symbol, t.exchange, t.last_price, t.open_price, t.high_price, t.low_price, t.volume,
       t.quote_volume, t.price_change, t.price_change_percent, t.num_trades, t.best_bid, t.best_ask, t.vwap,
       epoch_ms(t."timestamp") AS event_time
FROM tickers t LEFT JOIN alias_lookup l ON t.exchange = l.a_ex AND upper(t.symbol) = l.a_sym
WHERE t.symbol IS NOT NULL AND t.last_price IS NOT NULL

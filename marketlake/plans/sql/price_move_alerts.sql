WITH {{alias_lookup}},
moves AS (
    SELECT CASE WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE t.symbol END AS standard_symbol, t.exchange,
           epoch_ms(t."timestamp") AS event_time, t.last_price, t.open_price,
           (t.last_price - t.open_price) / t.open_price * 100 AS change_percent
    FROM tickers t LEFT JOIN alias_lookup l ON t.exchange = l.a_ex AND upper(t.symbol) = l.a_sym
    WHERE t.symbol IS NOT NULL AND t.last_price IS NOT NULL AND t.open_price > 0
)
SELECT *, CASE WHEN change_percent > 0 THEN 'up' ELSE 'down' END AS direction FROM moves WHERE abs(change_percent) >= 5

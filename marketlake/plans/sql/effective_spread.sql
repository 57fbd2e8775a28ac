WITH best AS (
    SELECT exchange, symbol, "timestamp" AS quoted, bid, ask FROM quotes
    WHERE bid IS NOT NULL AND ask IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exchange, symbol, "timestamp" ORDER BY bid DESC, ask) = 1
),
priced AS (
    SELECT * FROM trades WHERE price IS NOT NULL AND volume IS NOT NULL AND "timestamp" IS NOT NULL
    AND (exchange, symbol) IN (SELECT (exchange, symbol) FROM quotes WHERE exchange IS NOT NULL AND symbol IS NOT NULL)
)
SELECT t.exchange, t.symbol, epoch_ms(t."timestamp") AS event_time, t.price, t.volume, t.side, q.bid, q.ask,
       (t."timestamp" - q.quoted) / 1000.0::DOUBLE AS quote_age_seconds,
       CASE WHEN q.bid + q.ask > 0 THEN 2 * abs(t.price - (q.bid + q.ask) / 2) / ((q.bid + q.ask) / 2) * 10000 END
       AS effective_spread_bps
FROM priced t ASOF LEFT JOIN best q
     ON t.exchange = q.exchange AND t.symbol = q.symbol AND t."timestamp" >= q.quoted

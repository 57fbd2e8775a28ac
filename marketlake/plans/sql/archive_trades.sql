WITH {{alias_lookup}},
once AS (SELECT DISTINCT type, symbol, price, volume, "timestamp", side, trade_id, exchange, ingestion_timestamp,
                raw_message FROM trades)
SELECT CAST(epoch_ms(t."timestamp") AS DATE) AS day, t.exchange,
       CASE WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE t.symbol END AS standard_symbol, t.price,
       CASE WHEN t.volume < 0 THEN 0.0 ELSE t.volume END AS volume, t.side, t.trade_id, epoch_ms(t."timestamp") AS event_time
FROM once t LEFT JOIN alias_lookup l ON t.exchange = l.a_ex AND upper(t.symbol) = l.a_sym
WHERE t.price IS NOT NULL AND t.volume IS NOT NULL AND t.symbol IS NOT NULL

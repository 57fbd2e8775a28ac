{{alias_lookup}},
silver AS (
    SELECT t.exchange, t.symbol AS original_symbol, t.price, t.side, t.trade_id, t."timestamp", t.kafka_timestamp,
           CASE WHEN t.symbol IS NULL THEN NULL WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE t.symbol END AS standard_symbol,
           CASE WHEN t.volume < 0 THEN 0.0 ELSE t.volume END AS volume,
           epoch_ms(t."timestamp") AS event_time,
           CASE WHEN t.price IS NULL THEN NULL ELSE CAST(
               (CASE WHEN t.symbol IS NOT NULL AND t.exchange IS NOT NULL THEN 4 ELSE 0 END)
             + (CASE WHEN t.price > 0 AND t.price < 1000000 THEN 3 ELSE 0 END)
             + (CASE WHEN t.volume > 0 THEN 2 ELSE 0 END)
             + (CASE WHEN t."timestamp" IS NOT NULL THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS data_quality_score
    FROM trades t LEFT JOIN alias_lookup l ON t.exchange = l.a_ex AND upper(t.symbol) = l.a_sym
    WHERE t.price IS NOT NULL AND t.volume IS NOT NULL AND t.symbol IS NOT NULL
)

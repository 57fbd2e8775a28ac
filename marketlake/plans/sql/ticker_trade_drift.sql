WITH {{silver_trades}},
minutes AS (
    SELECT exchange, standard_symbol, "timestamp" // 60000 AS minute, sum(price * volume) / nullif(sum(volume), 0) AS vwap
    FROM silver WHERE "timestamp" IS NOT NULL GROUP BY ALL
),
prices AS (
    SELECT t.exchange, CASE WHEN l.a_sym IS NOT NULL THEN l.a_std ELSE t.symbol END AS standard_symbol, t.last_price,
           coalesce(epoch_ms(t."timestamp"), CAST(t.kafka_timestamp AS TIMESTAMP)) AS event_time
    FROM tickers t LEFT JOIN alias_lookup l ON t.exchange = l.a_ex AND upper(t.symbol) = l.a_sym
    WHERE t.symbol IS NOT NULL AND t.last_price IS NOT NULL
),
drifts AS (
    SELECT p.*, m.vwap, (p.last_price - m.vwap) / nullif(m.vwap, 0) * 100 AS drift_percent
    FROM prices p LEFT JOIN minutes m ON p.exchange IS NOT DISTINCT FROM m.exchange
         AND p.standard_symbol IS NOT DISTINCT FROM m.standard_symbol AND epoch_ms(p.event_time) // 60000 = m.minute
)
SELECT exchange, standard_symbol, event_time, last_price, vwap, drift_percent,
       coalesce(abs(drift_percent) > 0.5, false) AS diverging
FROM drifts

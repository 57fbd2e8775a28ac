WITH target AS (
    SELECT * FROM ticker_snapshots WHERE load_id = (SELECT max(load_id) FROM ticker_snapshots)
),
candidates AS (
    SELECT DISTINCT exchange, symbol, kafka_timestamp, last_price, best_bid, best_ask, volume, "timestamp"
    FROM tickers WHERE symbol IS NOT NULL AND last_price IS NOT NULL
),
latest AS (SELECT exchange, symbol, max(kafka_timestamp) AS kt FROM candidates GROUP BY exchange, symbol),
source AS (
    SELECT c.* FROM candidates c JOIN latest l ON c.exchange = l.exchange AND c.symbol = l.symbol AND c.kafka_timestamp = l.kt
)
SELECT coalesce(t.exchange, s.exchange) AS exchange, coalesce(t.symbol, s.symbol) AS symbol,
       CASE WHEN s.exchange IS NOT NULL THEN s.last_price ELSE t.last_price END AS last_price,
       CASE WHEN s.exchange IS NOT NULL THEN s.best_bid ELSE t.best_bid END AS best_bid,
       CASE WHEN s.exchange IS NOT NULL THEN s.best_ask ELSE t.best_ask END AS best_ask,
       CASE WHEN s.exchange IS NOT NULL THEN s.volume ELSE t.volume_24h END AS volume_24h,
       CASE WHEN s.exchange IS NOT NULL THEN s."timestamp" ELSE t.event_time END AS event_time,
       CASE WHEN t.exchange IS NULL THEN 'inserted' WHEN s.exchange IS NULL THEN 'kept' ELSE 'updated' END AS origin
FROM target t FULL OUTER JOIN source s ON t.exchange = s.exchange AND t.symbol = s.symbol

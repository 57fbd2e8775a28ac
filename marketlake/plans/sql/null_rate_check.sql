WITH counts AS (
    SELECT exchange, count(*) AS n,
           count(*) FILTER (WHERE type IS NULL) AS c_type, count(*) FILTER (WHERE symbol IS NULL) AS c_symbol,
           count(*) FILTER (WHERE price IS NULL) AS c_price, count(*) FILTER (WHERE volume IS NULL) AS c_volume,
           count(*) FILTER (WHERE "timestamp" IS NULL) AS c_timestamp, count(*) FILTER (WHERE side IS NULL) AS c_side,
           count(*) FILTER (WHERE trade_id IS NULL) AS c_trade_id, count(*) FILTER (WHERE exchange IS NULL) AS c_exchange,
           count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS c_ingestion_timestamp,
           count(*) FILTER (WHERE raw_message IS NULL) AS c_raw_message,
           count(*) FILTER (WHERE kafka_timestamp IS NULL) AS c_kafka_timestamp,
           count(*) FILTER (WHERE processing_timestamp IS NULL) AS c_processing_timestamp
    FROM trades GROUP BY exchange
),
long AS (
    SELECT exchange, n, 'type' AS column_name, c_type AS nulls FROM counts
    UNION ALL SELECT exchange, n, 'symbol', c_symbol FROM counts
    UNION ALL SELECT exchange, n, 'price', c_price FROM counts
    UNION ALL SELECT exchange, n, 'volume', c_volume FROM counts
    UNION ALL SELECT exchange, n, 'timestamp', c_timestamp FROM counts
    UNION ALL SELECT exchange, n, 'side', c_side FROM counts
    UNION ALL SELECT exchange, n, 'trade_id', c_trade_id FROM counts
    UNION ALL SELECT exchange, n, 'exchange', c_exchange FROM counts
    UNION ALL SELECT exchange, n, 'ingestion_timestamp', c_ingestion_timestamp FROM counts
    UNION ALL SELECT exchange, n, 'raw_message', c_raw_message FROM counts
    UNION ALL SELECT exchange, n, 'kafka_timestamp', c_kafka_timestamp FROM counts
    UNION ALL SELECT exchange, n, 'processing_timestamp', c_processing_timestamp FROM counts
)
SELECT exchange, column_name, n AS "rows", 100.0 * nulls / n AS null_percent, 100.0 * nulls / n <= 5 AS passed
FROM long

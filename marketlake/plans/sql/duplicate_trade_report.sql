WITH g AS (
    SELECT exchange, count(*) AS copies FROM trades
    GROUP BY type, symbol, price, volume, "timestamp", side, trade_id, exchange, ingestion_timestamp, raw_message
)
SELECT exchange, CAST(sum(copies) AS BIGINT) AS "rows", count(*) AS distinct_trades,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeat_rows, max(copies) AS max_copies
FROM g GROUP BY exchange

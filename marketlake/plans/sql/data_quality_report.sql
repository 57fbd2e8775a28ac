WITH flagged AS (
    SELECT *, CAST(kafka_timestamp AS DATE) AS day,
           CASE WHEN price IS NULL THEN NULL ELSE CAST(
               (CASE WHEN symbol IS NOT NULL AND exchange IS NOT NULL THEN 4 ELSE 0 END)
             + (CASE WHEN price > 0 AND price < 1000000 THEN 3 ELSE 0 END)
             + (CASE WHEN volume > 0 THEN 2 ELSE 0 END)
             + (CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS score
    FROM trades
),
distinct_trades AS (
    SELECT exchange, day, count(*) AS n FROM (
        SELECT DISTINCT exchange, day, type, symbol, price, volume, "timestamp", side, trade_id, ingestion_timestamp,
               raw_message FROM flagged) GROUP BY ALL
)
SELECT f.exchange, f.day, count(*) AS "rows",
       count(*) FILTER (WHERE price IS NOT NULL AND volume IS NOT NULL AND symbol IS NOT NULL) AS valid_rows,
       avg(score) AS avg_quality_score,
       count(*) FILTER (WHERE price IS NULL) AS null_price_rows,
       count(*) FILTER (WHERE volume <= 0) AS bad_volume_rows,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND epoch_ms(kafka_timestamp) - "timestamp" > 30000) AS late_rows,
       count(*) - any_value(d.n) AS repeat_rows
FROM flagged f JOIN distinct_trades d ON f.exchange = d.exchange AND f.day = d.day
GROUP BY f.exchange, f.day

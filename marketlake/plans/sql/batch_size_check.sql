WITH counts AS (
    SELECT exchange, date_trunc('minute', kafka_timestamp) AS minute_start, count(*) AS n
    FROM trades WHERE kafka_timestamp IS NOT NULL GROUP BY ALL
),
spans AS (SELECT exchange, min(minute_start) AS lo, max(minute_start) AS hi FROM counts GROUP BY exchange),
calendar AS (
    SELECT exchange, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute_start FROM spans
)
SELECT c.exchange, c.minute_start, coalesce(n, 0) AS "rows", coalesce(n, 0) >= 10 AS passed
FROM calendar c LEFT JOIN counts k ON c.exchange = k.exchange AND c.minute_start = k.minute_start

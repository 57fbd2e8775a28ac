WITH timed AS (
    SELECT *, date_trunc('minute', kafka_timestamp) AS batch_start FROM trades WHERE "timestamp" IS NOT NULL
),
batches AS (SELECT batch_start, max("timestamp") AS mx FROM timed GROUP BY batch_start),
marks AS (
    SELECT batch_start,
           max(mx) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS wm
    FROM batches
)
SELECT t.batch_start, count(*) AS "rows", count(*) FILTER (WHERE t."timestamp" < m.wm) AS dropped_rows,
       epoch_ms(any_value(m.wm)) AS watermark
FROM timed t JOIN marks m ON t.batch_start = m.batch_start
GROUP BY t.batch_start

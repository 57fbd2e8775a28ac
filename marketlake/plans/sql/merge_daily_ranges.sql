WITH loads AS (SELECT *, load_id = (SELECT max(load_id) FROM ticker_snapshots) AS newest,
                      date_trunc('day', load_ts) AS day_start FROM ticker_snapshots)
SELECT exchange, symbol, day_start, day_start + INTERVAL 1 DAY AS day_end, min(last_price) AS low_price,
       max(last_price) AS high_price, count(*) AS num_rows,
       CASE WHEN bool_and(newest) THEN 'inserted' WHEN bool_or(newest) THEN 'updated' ELSE 'kept' END AS origin
FROM loads GROUP BY ALL

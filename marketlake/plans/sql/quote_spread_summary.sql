SELECT exchange, symbol, epoch_ms("timestamp" // 60000 * 60000) AS window_start,
       epoch_ms("timestamp" // 60000 * 60000 + 60000) AS window_end, count(*) AS quotes,
       count(*) FILTER (WHERE bid > ask) AS crossed,
       avg(CASE WHEN bid IS NOT NULL AND ask IS NOT NULL THEN ask - bid END) AS avg_spread,
       avg(CASE WHEN bid IS NOT NULL AND ask IS NOT NULL AND ask + bid > 0 THEN (ask - bid) / ((ask + bid) / 2) * 10000 END)
         AS avg_spread_bps
FROM quotes WHERE "timestamp" IS NOT NULL
GROUP BY exchange, symbol, "timestamp" // 60000

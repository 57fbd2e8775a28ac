SELECT exchange, symbol, trade_id, price, volume, "timestamp",
       CASE WHEN price IS NULL THEN NULL ELSE CAST(
           (CASE WHEN symbol IS NOT NULL AND exchange IS NOT NULL THEN 4 ELSE 0 END)
         + (CASE WHEN price > 0 AND price < 1000000 THEN 3 ELSE 0 END)
         + (CASE WHEN volume > 0 THEN 2 ELSE 0 END)
         + (CASE WHEN "timestamp" IS NOT NULL THEN 1 ELSE 0 END) AS DOUBLE) / 10 END AS data_quality_score
FROM trades

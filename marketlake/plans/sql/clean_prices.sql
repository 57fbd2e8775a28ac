SELECT exchange, symbol, trade_id, CAST(price AS DOUBLE) AS price, CASE WHEN volume < 0 THEN 0.0 ELSE volume END AS volume
FROM trades

SELECT CASE topic WHEN 'raw-trades' THEN 'trades' WHEN 'raw-orderbook' THEN 'orderbook' ELSE 'ticker' END AS "table",
       count(*) AS "rows"
FROM log_records WHERE topic IN ('raw-trades', 'raw-orderbook', 'raw-ticker') GROUP BY topic

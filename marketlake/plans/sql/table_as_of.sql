WITH visible AS (SELECT * FROM ticker_snapshots WHERE load_ts <= TIMESTAMPTZ '2024-03-05 00:00:00+00'),
last AS (SELECT exchange, symbol, max(load_id) AS load_id FROM visible GROUP BY exchange, symbol)
SELECT v.load_id, v.load_ts, v.exchange, v.symbol, v.last_price, v.best_bid, v.best_ask, v.volume_24h, v.event_time
FROM visible v JOIN last l ON v.exchange = l.exchange AND v.symbol = l.symbol AND v.load_id = l.load_id

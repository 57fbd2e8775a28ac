WITH marked AS (
    SELECT t.*, (SELECT min(u.load_ts) FROM ticker_snapshots u
                 WHERE u.exchange = t.exchange AND u.symbol = t.symbol AND u.load_id > t.load_id) AS superseded_at
    FROM ticker_snapshots t
)
SELECT load_id, load_ts, exchange, symbol, last_price, best_bid, best_ask, volume_24h, event_time FROM marked
WHERE superseded_at IS NULL OR superseded_at >= TIMESTAMPTZ '2024-03-12 00:00:00+00' - INTERVAL 168 HOUR

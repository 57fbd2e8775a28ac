WITH msgs AS (
    SELECT *, ("timestamp", last_update_id, kafka_timestamp) AS ord, row_number() OVER () AS msg_id
    FROM books WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL
),
last_snap AS (
    SELECT exchange, symbol, max(ord) AS snap_ord FROM msgs WHERE snapshot IS NULL OR snapshot GROUP BY ALL
),
cur AS (
    SELECT m.* FROM msgs m JOIN last_snap s ON m.exchange = s.exchange AND m.symbol = s.symbol WHERE m.ord >= s.snap_ord
),
lv AS (
    SELECT exchange, symbol, 'bid' AS side, ord, u.pos, u.lvl.price AS price, u.lvl.volume AS volume
    FROM cur, LATERAL (SELECT unnest(bids) AS lvl, generate_subscripts(bids, 1) AS pos) u
    UNION ALL
    SELECT exchange, symbol, 'ask', ord, u.pos, u.lvl.price, u.lvl.volume
    FROM cur, LATERAL (SELECT unnest(asks) AS lvl, generate_subscripts(asks, 1) AS pos) u
),
fin AS (
    SELECT exchange, symbol, side, price, arg_max(volume, (ord, pos)) AS volume
    FROM lv WHERE price IS NOT NULL GROUP BY ALL
)
SELECT exchange, symbol, side,
       CAST(row_number() OVER (PARTITION BY exchange, symbol, side
                               ORDER BY CASE WHEN side = 'bid' THEN -price ELSE price END) AS INTEGER) AS level,
       price, volume
FROM fin WHERE volume > 0

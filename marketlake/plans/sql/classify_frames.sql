WITH v AS (
    SELECT *, json_valid(frame) AS ok, CASE WHEN json_valid(frame) THEN frame END AS j FROM raw_frames
),
f AS (
    SELECT *, json_type(j) AS jt, json_extract_string(j, '$.stream') AS stream FROM v
)
SELECT exchange, frame, received_at,
       CASE WHEN NOT ok THEN 'malformed'
            WHEN exchange = 'binance' THEN
                CASE WHEN jt = 'OBJECT' AND json_exists(j, '$.stream') AND json_exists(j, '$.data') THEN
                         CASE WHEN contains(stream, '@trade') THEN 'trade' WHEN contains(stream, '@depth') THEN 'orderbook'
                              WHEN contains(stream, '@ticker') THEN 'ticker' ELSE 'unknown' END
                     WHEN jt = 'OBJECT' THEN 'control' ELSE 'unknown' END
            WHEN exchange = 'coinbase' THEN
                CASE WHEN jt <> 'OBJECT' THEN 'unknown'
                     WHEN json_extract_string(j, '$.type') IN ('match', 'last_match') THEN 'trade'
                     WHEN json_extract_string(j, '$.type') IN ('snapshot', 'l2update') THEN 'orderbook'
                     WHEN json_extract_string(j, '$.type') = 'ticker' THEN 'ticker'
                     WHEN json_extract_string(j, '$.type') IN ('heartbeat', 'subscriptions', 'error') THEN 'control'
                     ELSE 'unknown' END
            WHEN exchange = 'kraken' THEN
                CASE WHEN jt = 'OBJECT' THEN 'control'
                     WHEN jt = 'ARRAY' AND json_array_length(j) >= 4 THEN
                         CASE WHEN json_extract_string(j, '$[2]') = 'trade' THEN 'trade'
                              WHEN json_extract_string(j, '$[2]') IN ('book', 'book-10', 'book-25', 'book-100') THEN 'orderbook'
                              WHEN json_extract_string(j, '$[2]') = 'ticker' THEN 'ticker'
                              WHEN json_extract_string(j, '$[2]') = 'spread' THEN 'spread'
                              ELSE 'unknown' END
                     ELSE 'unknown' END
            ELSE 'unknown' END AS type
FROM f

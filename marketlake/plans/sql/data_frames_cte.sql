parsed_frames AS (
    SELECT exchange, frame, received_at, epoch_us(received_at) // 1000 AS received_ms,
           CASE WHEN json_valid(frame) THEN frame END AS j
    FROM raw_frames
),
typed_frames AS (
    SELECT *, json_type(j) AS jt, json_extract_string(j, '$.stream') AS stream, json_extract_string(j, '$.type') AS cb_type,
           json_extract_string(j, '$[2]') AS channel
    FROM parsed_frames
),
data_frames AS (
    SELECT *,
           CASE WHEN j IS NULL THEN 'malformed'
                WHEN exchange = 'binance' AND jt = 'OBJECT' AND json_exists(j, '$.stream') AND json_exists(j, '$.data') THEN
                    CASE WHEN contains(stream, '@trade') THEN 'trade' WHEN contains(stream, '@depth') THEN 'orderbook'
                         WHEN contains(stream, '@ticker') THEN 'ticker' END
                WHEN exchange = 'coinbase' AND jt = 'OBJECT' THEN
                    CASE WHEN cb_type IN ('match', 'last_match') THEN 'trade' WHEN cb_type IN ('snapshot', 'l2update') THEN 'orderbook'
                         WHEN cb_type = 'ticker' THEN 'ticker' END
                WHEN exchange = 'kraken' AND jt = 'ARRAY' AND json_array_length(j) >= 4 THEN
                    CASE WHEN channel = 'trade' THEN 'trade' WHEN channel IN ('book', 'book-10', 'book-25', 'book-100') THEN 'orderbook'
                         WHEN channel = 'ticker' THEN 'ticker' WHEN channel = 'spread' THEN 'spread' END
           END AS type
    FROM typed_frames
)

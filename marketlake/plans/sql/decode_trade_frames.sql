WITH {{data_frames}},
single AS (
    SELECT exchange, received_at, received_ms, j AS e, j, 0 AS position FROM data_frames
    WHERE type = 'trade' AND exchange <> 'kraken'
),
kraken AS (
    SELECT f.exchange, f.received_at, f.received_ms, u.e, f.j, CAST(u.position AS INTEGER) AS position
    FROM data_frames f, LATERAL (SELECT unnest(CAST(json_extract(f.j, '$[1]') AS JSON[])) AS e,
                                        generate_subscripts(CAST(json_extract(f.j, '$[1]') AS JSON[]), 1) - 1 AS position) u
    WHERE f.type = 'trade' AND f.exchange = 'kraken'
)
SELECT exchange,
       CASE WHEN exchange = 'binance' THEN upper(json_extract_string(e, '$.data.s'))
            ELSE json_extract_string(e, '$.product_id') END AS symbol,
       TRY_CAST(json_extract_string(e, CASE WHEN exchange = 'binance' THEN '$.data.p' ELSE '$.price' END) AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(e, CASE WHEN exchange = 'binance' THEN '$.data.q' ELSE '$.size' END) AS DOUBLE) AS volume,
       coalesce(CASE WHEN exchange = 'binance' THEN TRY_CAST(json_extract_string(e, '$.data.T') AS BIGINT)
                     ELSE epoch_ms(TRY_CAST(json_extract_string(e, '$.time') AS TIMESTAMPTZ)) END, received_ms) AS "timestamp",
       CASE WHEN exchange = 'binance' THEN CASE WHEN json_extract_string(e, '$.data.m') = 'true' THEN 'sell' ELSE 'buy' END
            ELSE json_extract_string(e, '$.side') END AS side,
       TRY_CAST(json_extract_string(e, CASE WHEN exchange = 'binance' THEN '$.data.t' ELSE '$.trade_id' END) AS BIGINT) AS trade_id,
       position, received_at
FROM single
UNION ALL
SELECT exchange, json_extract_string(j, '$[3]') AS symbol,
       TRY_CAST(json_extract_string(e, '$[0]') AS DOUBLE), TRY_CAST(json_extract_string(e, '$[1]') AS DOUBLE),
       coalesce(CAST(floor(TRY_CAST(json_extract_string(e, '$[2]') AS DECIMAL(38, 12)) * 1000) AS BIGINT), received_ms),
       CASE json_extract_string(e, '$[3]') WHEN 'b' THEN 'buy' WHEN 's' THEN 'sell' ELSE json_extract_string(e, '$[3]') END,
       CAST(NULL AS BIGINT), position, received_at
FROM kraken

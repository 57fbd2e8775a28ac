WITH {{data_frames}},
b AS (
    SELECT *,
           CASE WHEN exchange = 'kraken' THEN json_extract(j, '$[1]') END AS kd,
           CASE WHEN exchange = 'kraken' THEN json_exists(j, '$[1].b') OR json_exists(j, '$[1].a') END AS k_update
    FROM data_frames WHERE type = 'orderbook'
),
sides AS (
    SELECT *,
           CASE WHEN exchange = 'binance' THEN CAST(json_extract(j, '$.data.bids') AS JSON[])[1:20]
                WHEN exchange = 'coinbase' AND cb_type = 'l2update' THEN
                    list_transform(list_filter(CAST(json_extract(j, '$.changes') AS JSON[]),
                                               lambda c: json_extract_string(c, '$[0]') = 'buy'),
                                   lambda c: json_array(json_extract(c, '$[1]'), json_extract(c, '$[2]')))
                WHEN exchange = 'coinbase' THEN CAST(json_extract(j, '$.bids') AS JSON[])[1:20]
                ELSE list_filter(coalesce(CAST(json_extract(kd, CASE WHEN k_update THEN '$.b' ELSE '$.bs' END) AS JSON[]), []),
                                 lambda l: coalesce(json_array_length(l), 0) >= 3)[1:20] END AS bid_levels,
           CASE WHEN exchange = 'binance' THEN CAST(json_extract(j, '$.data.asks') AS JSON[])[1:20]
                WHEN exchange = 'coinbase' AND cb_type = 'l2update' THEN
                    list_transform(list_filter(CAST(json_extract(j, '$.changes') AS JSON[]),
                                               lambda c: json_extract_string(c, '$[0]') = 'sell'),
                                   lambda c: json_array(json_extract(c, '$[1]'), json_extract(c, '$[2]')))
                WHEN exchange = 'coinbase' THEN CAST(json_extract(j, '$.asks') AS JSON[])[1:20]
                ELSE list_filter(coalesce(CAST(json_extract(kd, CASE WHEN k_update THEN '$.a' ELSE '$.as' END) AS JSON[]), []),
                                 lambda l: coalesce(json_array_length(l), 0) >= 3)[1:20] END AS ask_levels
    FROM b
)
SELECT exchange,
       CASE exchange WHEN 'binance' THEN upper(split_part(stream, '@', 1)) WHEN 'coinbase' THEN json_extract_string(j, '$.product_id')
                     ELSE json_extract_string(j, '$[3]') END AS symbol,
       list_transform(bid_levels, lambda l: {'price': TRY_CAST(json_extract_string(l, '$[0]') AS DOUBLE),
                                             'volume': TRY_CAST(json_extract_string(l, '$[1]') AS DOUBLE)}) AS bids,
       list_transform(ask_levels, lambda l: {'price': TRY_CAST(json_extract_string(l, '$[0]') AS DOUBLE),
                                             'volume': TRY_CAST(json_extract_string(l, '$[1]') AS DOUBLE)}) AS asks,
       coalesce(CASE exchange WHEN 'binance' THEN TRY_CAST(json_extract_string(j, '$.data.E') AS BIGINT)
                              WHEN 'coinbase' THEN epoch_ms(TRY_CAST(json_extract_string(j, '$.time') AS TIMESTAMPTZ)) END,
                received_ms) AS "timestamp",
       CASE exchange WHEN 'binance' THEN true WHEN 'coinbase' THEN cb_type = 'snapshot' ELSE NOT k_update END AS snapshot,
       CASE WHEN exchange = 'binance' THEN TRY_CAST(json_extract_string(j, '$.data.lastUpdateId') AS BIGINT) END AS last_update_id,
       received_at
FROM sides
WHERE NOT (exchange = 'kraken' AND len(bid_levels) = 0 AND len(ask_levels) = 0)

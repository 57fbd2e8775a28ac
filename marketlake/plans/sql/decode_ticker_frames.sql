WITH {{data_frames}},
t AS (SELECT * FROM data_frames WHERE type = 'ticker')
SELECT exchange,
       CASE exchange WHEN 'binance' THEN upper(json_extract_string(j, '$.data.s')) WHEN 'coinbase' THEN json_extract_string(j, '$.product_id')
                     ELSE json_extract_string(j, '$[3]') END AS symbol,
       TRY_CAST(json_extract_string(j, CASE exchange WHEN 'binance' THEN '$.data.c' WHEN 'coinbase' THEN '$.price' ELSE '$[1].c[0]' END) AS DOUBLE) AS last_price,
       TRY_CAST(json_extract_string(j, CASE exchange WHEN 'binance' THEN '$.data.o' WHEN 'coinbase' THEN '$.open_24h' ELSE '$[1].o[0]' END) AS DOUBLE) AS open_price,
       TRY_CAST(json_extract_string(j, CASE exchange WHEN 'binance' THEN '$.data.h' WHEN 'coinbase' THEN '$.high_24h' ELSE '$[1].h[0]' END) AS DOUBLE) AS high_price,
       TRY_CAST(json_extract_string(j, CASE exchange WHEN 'binance' THEN '$.data.l' WHEN 'coinbase' THEN '$.low_24h' ELSE '$[1].l[0]' END) AS DOUBLE) AS low_price,
       TRY_CAST(json_extract_string(j, CASE exchange WHEN 'binance' THEN '$.data.v' WHEN 'coinbase' THEN '$.volume_24h' ELSE '$[1].v[0]' END) AS DOUBLE) AS volume,
       CASE WHEN exchange = 'binance' THEN TRY_CAST(json_extract_string(j, '$.data.q') AS DOUBLE) END AS quote_volume,
       CASE WHEN exchange = 'binance' THEN TRY_CAST(json_extract_string(j, '$.data.p') AS DOUBLE) END AS price_change,
       CASE WHEN exchange = 'binance' THEN TRY_CAST(json_extract_string(j, '$.data.P') AS DOUBLE) END AS price_change_percent,
       coalesce(CASE exchange WHEN 'binance' THEN TRY_CAST(json_extract_string(j, '$.data.E') AS BIGINT)
                              WHEN 'coinbase' THEN epoch_ms(TRY_CAST(json_extract_string(j, '$.time') AS TIMESTAMPTZ)) END,
                received_ms) AS "timestamp",
       CASE exchange WHEN 'binance' THEN TRY_CAST(json_extract_string(j, '$.data.n') AS INTEGER)
                     WHEN 'kraken' THEN TRY_CAST(json_extract_string(j, '$[1].t[0]') AS INTEGER) END AS num_trades,
       CASE exchange WHEN 'coinbase' THEN TRY_CAST(json_extract_string(j, '$.best_bid') AS DOUBLE)
                     WHEN 'kraken' THEN TRY_CAST(json_extract_string(j, '$[1].b[0]') AS DOUBLE) END AS best_bid,
       CASE exchange WHEN 'coinbase' THEN TRY_CAST(json_extract_string(j, '$.best_ask') AS DOUBLE)
                     WHEN 'kraken' THEN TRY_CAST(json_extract_string(j, '$[1].a[0]') AS DOUBLE) END AS best_ask,
       CASE WHEN exchange = 'kraken' THEN TRY_CAST(json_extract_string(j, '$[1].p[0]') AS DOUBLE) END AS vwap,
       received_at
FROM t

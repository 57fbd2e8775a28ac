WITH {{data_frames}}
SELECT exchange, json_extract_string(j, '$[3]') AS symbol,
       TRY_CAST(json_extract_string(j, '$[1][0]') AS DOUBLE) AS bid, TRY_CAST(json_extract_string(j, '$[1][1]') AS DOUBLE) AS ask,
       coalesce(CAST(floor(TRY_CAST(json_extract_string(j, '$[1][2]') AS DECIMAL(38, 12)) * 1000) AS BIGINT), received_ms) AS "timestamp",
       TRY_CAST(json_extract_string(j, '$[1][3]') AS DOUBLE) AS bid_volume,
       TRY_CAST(json_extract_string(j, '$[1][4]') AS DOUBLE) AS ask_volume, received_at
FROM data_frames WHERE type = 'spread'

WITH r AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, "timestamp" AS kafka_timestamp, NOT coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS corrupt
    FROM log_records WHERE topic = 'raw-ticker'
)
SELECT CASE WHEN NOT corrupt AND json_type(v, '$.type') = 'VARCHAR' THEN json_extract_string(v, '$.type') END AS type,
       CASE WHEN NOT corrupt AND json_type(v, '$.symbol') = 'VARCHAR' THEN json_extract_string(v, '$.symbol') END AS symbol,
       CASE WHEN NOT corrupt AND json_type(v, '$.last_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.last_price') AS DOUBLE) END AS last_price,
       CASE WHEN NOT corrupt AND json_type(v, '$.open_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.open_price') AS DOUBLE) END AS open_price,
       CASE WHEN NOT corrupt AND json_type(v, '$.high_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.high_price') AS DOUBLE) END AS high_price,
       CASE WHEN NOT corrupt AND json_type(v, '$.low_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.low_price') AS DOUBLE) END AS low_price,
       CASE WHEN NOT corrupt AND json_type(v, '$.volume') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.volume') AS DOUBLE) END AS volume,
       CASE WHEN NOT corrupt AND json_type(v, '$.quote_volume') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.quote_volume') AS DOUBLE) END AS quote_volume,
       CASE WHEN NOT corrupt AND json_type(v, '$.price_change') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.price_change') AS DOUBLE) END AS price_change,
       CASE WHEN NOT corrupt AND json_type(v, '$.price_change_percent') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.price_change_percent') AS DOUBLE) END AS price_change_percent,
       CASE WHEN NOT corrupt AND json_type(v, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.timestamp') AS BIGINT) END AS "timestamp",
       CASE WHEN NOT corrupt AND json_type(v, '$.num_trades') IN ('UBIGINT', 'BIGINT')
                 AND CAST(json_extract(v, '$.num_trades') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract(v, '$.num_trades') AS INTEGER) END AS num_trades,
       CASE WHEN NOT corrupt AND json_type(v, '$.exchange') = 'VARCHAR' THEN json_extract_string(v, '$.exchange') END AS exchange,
       CASE WHEN NOT corrupt AND json_type(v, '$.best_bid') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.best_bid') AS DOUBLE) END AS best_bid,
       CASE WHEN NOT corrupt AND json_type(v, '$.best_ask') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.best_ask') AS DOUBLE) END AS best_ask,
       CASE WHEN NOT corrupt AND json_type(v, '$.vwap') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.vwap') AS DOUBLE) END AS vwap,
       CASE WHEN NOT corrupt AND json_type(v, '$.ingestion_timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.ingestion_timestamp') END AS ingestion_timestamp,
       CASE WHEN NOT corrupt AND json_type(v, '$.raw_message') = 'VARCHAR' THEN json_extract_string(v, '$.raw_message') END AS raw_message,
       corrupt, kafka_timestamp
FROM r

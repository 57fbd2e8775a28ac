WITH r AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, "timestamp" AS kafka_timestamp, NOT coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS corrupt
    FROM log_records WHERE topic = 'raw-trades'
)
SELECT CASE WHEN NOT corrupt AND json_type(v, '$.type') = 'VARCHAR' THEN json_extract_string(v, '$.type') END AS type,
       CASE WHEN NOT corrupt AND json_type(v, '$.symbol') = 'VARCHAR' THEN json_extract_string(v, '$.symbol') END AS symbol,
       CASE WHEN NOT corrupt AND json_type(v, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.price') AS DOUBLE) END AS price,
       CASE WHEN NOT corrupt AND json_type(v, '$.volume') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.volume') AS DOUBLE) END AS volume,
       CASE WHEN NOT corrupt AND json_type(v, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.timestamp') AS BIGINT) END AS "timestamp",
       CASE WHEN NOT corrupt AND json_type(v, '$.side') = 'VARCHAR' THEN json_extract_string(v, '$.side') END AS side,
       CASE WHEN NOT corrupt AND json_type(v, '$.trade_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(v, '$.trade_id') AS BIGINT) END AS trade_id,
       CASE WHEN NOT corrupt AND json_type(v, '$.exchange') = 'VARCHAR' THEN json_extract_string(v, '$.exchange') END AS exchange,
       CASE WHEN NOT corrupt AND json_type(v, '$.ingestion_timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.ingestion_timestamp') END AS ingestion_timestamp,
       CASE WHEN NOT corrupt AND json_type(v, '$.raw_message') = 'VARCHAR' THEN json_extract_string(v, '$.raw_message') END AS raw_message,
       corrupt, kafka_timestamp
FROM r

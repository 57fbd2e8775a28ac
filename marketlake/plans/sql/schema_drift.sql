WITH declared AS (
    SELECT topic, unnest(string_split(fields, ' ')) AS field, kept FROM (VALUES
        ('raw-trades', 'type symbol side exchange ingestion_timestamp raw_message', ['text']),
        ('raw-trades', 'price volume', ['integer', 'fraction']),
        ('raw-trades', 'timestamp trade_id', ['integer']),
        ('raw-orderbook', 'type symbol exchange ingestion_timestamp raw_message', ['text']),
        ('raw-orderbook', 'bids asks', ['array']),
        ('raw-orderbook', 'timestamp last_update_id', ['integer']),
        ('raw-orderbook', 'snapshot', ['boolean']),
        ('raw-ticker', 'type symbol exchange ingestion_timestamp raw_message', ['text']),
        ('raw-ticker', 'last_price open_price high_price low_price volume quote_volume price_change price_change_percent '
                       || 'best_bid best_ask vwap', ['integer', 'fraction']),
        ('raw-ticker', 'timestamp num_trades', ['integer'])) AS v(topic, fields, kept)
),
objects AS (
    SELECT topic, value AS v, CASE WHEN json_type(value, '$.exchange') = 'VARCHAR' THEN value ->> '$.exchange' END AS exchange
    FROM log_records WHERE topic IN ('raw-trades', 'raw-orderbook', 'raw-ticker') AND json_valid(value)
                     AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
),
fields AS (SELECT topic, exchange, v, unnest(list_distinct(json_keys(v))) AS field FROM objects),
sent AS (
    SELECT topic, exchange, field, CASE json_type(v, '$."' || field || '"')
               WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
               WHEN 'OBJECT' THEN 'object' WHEN 'DOUBLE' THEN 'fraction' ELSE 'integer' END AS kind, count(*) AS messages
    FROM fields GROUP BY ALL
),
totals AS (SELECT topic, exchange, count(*) AS total FROM objects GROUP BY ALL),
absent AS (
    SELECT t.topic, t.exchange, d.field, 'absent' AS kind,
           t.total - coalesce((SELECT sum(messages) FROM sent s WHERE s.topic = t.topic AND s.field = d.field
                               AND s.exchange IS NOT DISTINCT FROM t.exchange), 0) AS messages
    FROM totals t JOIN declared d ON d.topic = t.topic
)
SELECT a.topic, a.exchange, a.field, a.kind, CAST(a.messages AS BIGINT) AS messages,
       CASE WHEN d.kept IS NULL THEN 'undeclared' WHEN a.kind IN ('null', 'absent') THEN 'empty'
            WHEN list_contains(d.kept, a.kind) THEN 'read' ELSE 'unreadable' END AS outcome
FROM (FROM sent UNION ALL FROM absent WHERE messages > 0) a LEFT JOIN declared d ON d.topic = a.topic AND d.field = a.field

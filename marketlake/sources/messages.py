"""The message log: publishing decoded frames as records, and parsing records into Bronze rows.

Offline the log is a folder of records with Kafka's envelope columns
(``topic, partition, offset, key, value, timestamp, timestampType``); with a
Kafka connector installed the same functions read ``format("kafka")`` frames,
whose ``value`` is cast to text first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.config import DEFAULT_TOPIC, TOPIC_BY_TYPE
from marketlake.functions.json_text import is_json, is_text, number_at, parse_whole
from marketlake.functions.times import iso_text
from marketlake.sources import schemas
from marketlake.sources.frames import (BOOK_FRAME_COLUMNS, SPREAD_FRAME_COLUMNS, TICKER_FRAME_COLUMNS,
                                       TRADE_FRAME_COLUMNS, book_kept, decoded_fields, exploded_data_frames)


def topic_for(message_type: Column) -> Column:
    """Log topic of a message type; unknown types go to the trade topic."""
    out = None
    for t, topic in TOPIC_BY_TYPE.items():
        out = F.when(message_type == t, F.lit(topic)) if out is None else out.when(message_type == t, F.lit(topic))
    return out.otherwise(F.lit(DEFAULT_TOPIC))


def publish_messages(frames: DataFrame) -> DataFrame:
    """Message-log records ``(topic, key, value)`` for every decoded frame row.

    The topic follows the message type, the key is the symbol (NULL when
    empty) and the value is the decoded row as JSON plus ``type``,
    ``ingestion_timestamp`` (receipt time as ISO text) and ``raw_message``.
    Frames are parsed and decoded in a single pass: each row builds the JSON
    of its own message type.
    """
    rows = exploded_data_frames(frames)
    kind = F.col("type")
    layouts = {"trade": TRADE_FRAME_COLUMNS, "orderbook": BOOK_FRAME_COLUMNS, "ticker": TICKER_FRAME_COLUMNS,
               "spread": SPREAD_FRAME_COLUMNS}
    value = symbol = None
    for message_type, fields in decoded_fields().items():
        body = [fields[c].alias(c) if c in fields else F.col(c) for c in layouts[message_type] if c != "exchange"]
        doc = F.to_json(F.struct(F.lit(message_type).alias("type"), F.col("exchange"), *body,
                                 iso_text(F.col("received_at")).alias("ingestion_timestamp"),
                                 F.col("frame").alias("raw_message")),
                        {"ignoreNullFields": "false", "timeZone": "UTC",
                         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        is_kind = kind == message_type
        value = F.when(is_kind, doc) if value is None else value.when(is_kind, doc)
        symbol = F.when(is_kind, fields["symbol"]) if symbol is None else symbol.when(is_kind, fields["symbol"])
    book = decoded_fields()["orderbook"]
    kept = F.when(kind == "orderbook", book_kept(book["bids"], book["asks"])).otherwise(F.lit(True))
    return (rows.where(kept)
            .select(topic_for(kind).alias("topic"), F.when(symbol != "", symbol).alias("key"), value.alias("value")))


def write_log(records: DataFrame, path: str | None = None, fmt: str = "parquet",
              options: dict[str, str] | None = None) -> None:
    """Write records to the log: a folder partitioned by topic, or a Kafka sink via ``fmt="kafka"``."""
    writer = records.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").partitionBy("topic").save(path)


def _text_value(log: DataFrame) -> Column:
    value_type = dict(log.dtypes).get("value")
    return F.col("value").cast("string") if value_type == "binary" else F.col("value")


def _parse(log: DataFrame, topic: str, scalar_schema, columns: list[str], extra: dict[str, Column] | None = None):
    records = log.where(F.col("topic") == topic).withColumn("_text", _text_value(log))
    first = F.regexp_extract("_text", r"^[ \t\n\r]*(.)", 1)
    parsed = records.withColumn("_v", parse_whole(F.col("_text"))).select(
        F.from_json("_text", scalar_schema).alias("_m"), "_v",
        F.coalesce(~is_json(F.col("_text"), F.col("_v")) | (first != "{"), F.lit(True)).alias("corrupt"),
        F.col("timestamp").alias("kafka_timestamp"), "_text")
    out = []
    for c in columns:
        if extra and c in extra:
            e = extra[c]
        else:
            # from_json turns any value into text, and the text "NaN" into a number.
            wants_text = scalar_schema[c].dataType.typeName() == "string"
            e = F.when(is_text(F.col("_v"), c) == wants_text, F.col(f"_m.{c}"))
        out.append(F.when(F.col("corrupt"), F.lit(None)).otherwise(e).cast(
            dict((f.name, f.dataType) for f in schemas.BOOK_MESSAGE.fields + schemas.TICKER_MESSAGE.fields
                 + schemas.TRADE_MESSAGE.fields)[c]).alias(c))
    return parsed.select(*out, "corrupt", "kafka_timestamp")


def parse_trade_messages(log: DataFrame) -> DataFrame:
    """Bronze trades from ``raw-trades`` records, against the declared trade schema.

    A field that is absent or of another JSON kind (a price sent as text, a
    fractional or text timestamp) is NULL; a value that is not a JSON object
    gives NULL fields and ``corrupt`` true.
    """
    return _parse(log, "raw-trades", schemas.TRADE_MESSAGE, [f.name for f in schemas.TRADE_MESSAGE.fields])


def _message_levels(side: str) -> Column:
    arr = F.try_variant_get(F.col("_v"), f"$.{side}", "array<variant>")

    def level(lvl: Column) -> Column:
        price, volume = (F.coalesce(number_at(lvl, f"$.{name}"), number_at(lvl, f"$[{place}]"))
                         for place, name in enumerate(("price", "volume")))
        return F.struct(price.alias("price"), volume.alias("volume"))

    return F.transform(arr, level)


def parse_book_messages(log: DataFrame) -> DataFrame:
    """Bronze books from ``raw-orderbook`` records; levels may be objects or ``[price, volume]`` pairs."""
    return _parse(log, "raw-orderbook", schemas.BOOK_MESSAGE_SCALARS,
                  [f.name for f in schemas.BOOK_MESSAGE.fields],
                  {"bids": _message_levels("bids"), "asks": _message_levels("asks")})


def parse_ticker_messages(log: DataFrame) -> DataFrame:
    """Bronze tickers from ``raw-ticker`` records (spread quotes stay, with ticker fields NULL)."""
    return _parse(log, "raw-ticker", schemas.TICKER_MESSAGE, [f.name for f in schemas.TICKER_MESSAGE.fields])

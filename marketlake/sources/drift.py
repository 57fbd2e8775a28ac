"""Comparing the fields that messages really carry with the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.joins import join_on
from marketlake.functions.json_text import kind_of, object_fields, parse_whole, text_at
from marketlake.sources import schemas

DECLARED = {"raw-trades": schemas.TRADE_MESSAGE, "raw-orderbook": schemas.BOOK_MESSAGE, "raw-ticker": schemas.TICKER_MESSAGE}
#: JSON kinds that the log parsers keep for a declared type.
KEPT_KINDS = {T.StringType: ["text"], T.DoubleType: ["integer", "fraction"], T.LongType: ["integer"],
              T.IntegerType: ["integer"], T.BooleanType: ["boolean"], T.ArrayType: ["array"]}


def schema_drift(log: DataFrame) -> DataFrame:
    """How often each topic and exchange sends each top-level field, by JSON kind, and what parsing makes of it.

    Only values that are JSON objects count.  A declared field that a value lacks is 'absent'.  ``outcome`` is
    'undeclared', 'empty' (null or absent), 'read', or 'unreadable' where the parsers drop this kind.  Fields are counted before
    anything is joined, so the joined tables hold one row per field and kind.
    """
    declared = log.sparkSession.createDataFrame(
        [(topic, f.name, KEPT_KINDS[type(f.dataType)]) for topic, schema in DECLARED.items() for f in schema.fields],
        "topic string, field string, kept array<string>")
    values = log.where(F.col("topic").isin(*DECLARED)).select("topic", "value", parse_whole(F.col("value")).alias("parsed"))
    objects = values.where(F.schema_of_variant("parsed").startswith("OBJECT")).select(
        "topic", text_at(F.col("parsed"), "$.exchange").alias("exchange"), object_fields(F.col("value")).alias("fields"))
    source = ["topic", "exchange"]
    # The NULL field stands for the message itself.
    entries = F.concat(F.transform("fields", lambda f: F.struct(f["key"].alias("field"), kind_of(f["value"]).alias("kind"))),
                       F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("message").alias("kind"))))
    counts = objects.select(*source, F.inline(entries)).groupBy(*source, "field", "kind").agg(F.count("*").alias("messages"))
    sent = counts.where("field is not null")
    expected = counts.where("field is null").select(*source, F.col("messages").alias("total")).join(
        declared.select("topic", "field"), "topic")
    found = sent.groupBy(*source, "field").agg(F.sum("messages").alias("found"))
    lacking = F.col("total") - F.coalesce("found", F.lit(0))
    absent = join_on(expected, found, [*source, "field"], "left").select(
        *source, "field", F.lit("absent").alias("kind"), lacking.alias("messages")).where("messages > 0")
    outcome = (F.when(F.col("kept").isNull(), "undeclared").when(F.col("kind").isin("null", "absent"), "empty")
               .when(F.array_contains("kept", F.col("kind")), "read").otherwise("unreadable"))
    return sent.unionByName(absent).join(declared, ["topic", "field"], "left").select(
        *source, "field", "kind", "messages", outcome.alias("outcome"))

"""Merging rows into a table on any condition, with the changes given as SQL text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import utc_floor
from marketlake.operators.upkeep import ConflictingSourceRows

_PRESENT = "_is_present"


def merge_into(target: DataFrame, source: DataFrame, path: str, condition: str, updates: Mapping[str, str],
               inserts: Mapping[str, str]) -> DataFrame:
    """Write ``target`` with ``source`` merged into it to the new folder ``path``, and read it back.

    ``condition`` and the values of ``updates`` and ``inserts`` are SQL over ``target.<column>`` and
    ``source.<column>``.  A target row that meets the condition gets the ``updates``, others stay as they are.
    Source rows that meet no target row are inserted; columns missing from ``inserts`` are NULL there.
    ``origin`` tells 'updated', 'kept' and 'inserted' rows apart.

    Two source rows for one target row raise ``ConflictingSourceRows``.  The join would repeat that
    target row, so a count of the written rows reveals it.  State equalities in the condition: they are what
    rows are dealt out by, and a comparison beside them is checked within each group.
    """
    unknown = (set(updates) | set(inserts)) - set(target.columns)
    if unknown:
        raise ValueError(f"not columns of the target: {', '.join(sorted(unknown))}")
    left = target.withColumn(_PRESENT, F.lit(True)).alias("target")
    right = source.withColumn(_PRESENT, F.lit(True)).alias("source")
    joined = left.join(right, F.expr(condition), "full_outer")
    is_new, is_matched = F.col(f"target.{_PRESENT}").isNull(), F.col(f"source.{_PRESENT}").isNotNull()
    columns = [
        F.when(is_new, F.expr(inserts.get(name, "null"))).when(is_matched, F.expr(updates.get(name, f"target.`{name}`")))
        .otherwise(F.col(f"target.`{name}`")).cast(target.schema[name].dataType).alias(name) for name in target.columns]
    origin = F.when(is_new, "inserted").when(is_matched, "updated").otherwise("kept")
    joined.select(*columns, origin.alias("origin")).write.mode("errorifexists").parquet(path)
    merged = target.sparkSession.read.parquet(path)
    if merged.where("origin != 'inserted'").count() != target.count():
        raise ConflictingSourceRows(f"two source rows match one target row; do not use {path}")
    return merged


def daily_ranges(snapshots: DataFrame) -> DataFrame:
    """Lowest and highest last price of each market and UTC day of loading, with the earliest load time."""
    day = utc_floor("load_ts", 86_400)
    return (snapshots.groupBy("exchange", "symbol", day.alias("day_start"))
            .agg(F.min("load_ts").alias("load_ts"), F.min("last_price").alias("low_price"),
                 F.max("last_price").alias("high_price"), F.count("*").alias("num_rows"))
            .withColumn("day_end", F.timestamp_micros(F.unix_micros("day_start") + 86_400_000_000)))

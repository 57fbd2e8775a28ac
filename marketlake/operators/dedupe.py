"""Repeated deliveries: the same trade sent more than once by retries or replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that identify a trade delivery; broker and write times are left out,
# since a retry differs only in those.
TRADE_IDENTITY = ("type", "symbol", "price", "volume", "timestamp", "side", "trade_id", "exchange",
                  "ingestion_timestamp", "raw_message")


def dedupe_trades(trades: DataFrame, identity: tuple[str, ...] = TRADE_IDENTITY) -> DataFrame:
    """One row per trade, keeping the earliest broker time of its copies.

    Rows are the same trade when equal in every identity column, NULLs equal;
    distinct trades without an id are never merged.  Partial aggregation
    collapses copies before the shuffle.  Running it again changes nothing.
    """
    return (trades.groupBy(*identity).agg(F.min("kafka_timestamp").alias("kafka_timestamp"))
            .select(*identity, "kafka_timestamp"))


def short_identity() -> list[Column]:
    """The identity columns with the raw message as a digest, for counting trades without moving their messages."""
    return [F.sha2("raw_message", 256).alias(c) if c == "raw_message" else F.col(c) for c in TRADE_IDENTITY]


def copies_per_trade(trades: DataFrame, keys: tuple[str, ...] = (),
                     identity: tuple[str, ...] = TRADE_IDENTITY) -> DataFrame:
    """Copy count of every distinct trade, with extra grouping ``keys`` first."""
    cols = list(dict.fromkeys([*keys, *identity]))
    return trades.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_trade_report(trades: DataFrame) -> DataFrame:
    """Per exchange: rows, distinct trades, repeated rows and the largest copy count."""
    groups = copies_per_trade(trades.select(*short_identity()))
    return (groups.groupBy("exchange")
            .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_trades"),
                 F.max("copies").cast("bigint").alias("max_copies"))
            .select("exchange", "rows", "distinct_trades",
                    (F.col("rows") - F.col("distinct_trades")).alias("repeat_rows"), "max_copies"))

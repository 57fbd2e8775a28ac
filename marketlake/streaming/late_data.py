"""What a watermark drops: replaying Bronze trades in arrival order, one micro-batch per minute.

Computed with aggregates instead of running a stream: the largest event time of each arrival minute, its
running maximum, and a join back.  The table of minutes grows with the time span, not with the row count.  It
is written first, so that Spark knows its size and leaves the trades where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.config import WATERMARK_DELAY_MS
from marketlake.functions.times import millis_to_timestamp, utc_day, utc_floor
from marketlake.session import new_work_dir


def batch_watermarks(trades: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, batch_seconds: int = 60) -> DataFrame:
    """The watermark in force before each arrival micro-batch.

    It is the largest event time of all earlier batches minus the delay; NULL before the first batch.
    Batches are compared within their day and with the days before it.
    """
    timed = trades.where(F.col("timestamp").isNotNull())
    per_batch = timed.groupBy(utc_floor("kafka_timestamp", batch_seconds).alias("batch_start")).agg(
        F.max("timestamp").alias("latest")).withColumn("day", utc_day("batch_start"))
    path = new_work_dir(trades.sparkSession, "arrival_batches")
    per_batch.write.parquet(path)
    per_batch = trades.sparkSession.read.schema(per_batch.schema).parquet(path)
    before = (Window.unboundedPreceding, -1)
    days = per_batch.groupBy("day").agg(F.max("latest").alias("latest")).select(
        "day", F.max("latest").over(Window.orderBy("day").rowsBetween(*before)).alias("earlier_days"))
    in_day = F.max("latest").over(Window.partitionBy("day").orderBy("batch_start").rowsBetween(*before))
    return per_batch.withColumn("same_day", in_day).join(days, "day").select(
        "batch_start", (F.greatest("same_day", "earlier_days") - F.lit(delay_ms)).alias("watermark_ms"))


def with_watermark(trades: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, batch_seconds: int = 60) -> DataFrame:
    """Trades with an event time, the start of their arrival micro-batch and the watermark in force for it."""
    timed = trades.where(F.col("timestamp").isNotNull()).withColumn(
        "batch_start", utc_floor("kafka_timestamp", batch_seconds))
    return timed.join(batch_watermarks(trades, delay_ms, batch_seconds), "batch_start")


def late_trades(trades: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, batch_seconds: int = 60) -> DataFrame:
    """Every trade whose event time is below the watermark of its arrival micro-batch."""
    return (with_watermark(trades, delay_ms, batch_seconds).where(F.col("timestamp") < F.col("watermark_ms"))
            .select("exchange", "symbol", "trade_id", millis_to_timestamp("timestamp").alias("event_time"),
                    "kafka_timestamp", millis_to_timestamp("watermark_ms").alias("watermark")))


def late_counts_per_batch(trades: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
                          batch_seconds: int = 60) -> DataFrame:
    """Rows and dropped rows of every arrival micro-batch, with its watermark."""
    return (with_watermark(trades, delay_ms, batch_seconds).groupBy("batch_start")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("timestamp") < F.col("watermark_ms"), F.lit(1))).alias("dropped_rows"),
                 F.first(millis_to_timestamp("watermark_ms")).alias("watermark"))
            .orderBy("batch_start"))

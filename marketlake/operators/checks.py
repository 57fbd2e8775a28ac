"""Data-quality checks over Bronze trades: nulls, batch sizes, freshness, lag and a daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.config import (FRESHNESS_THRESHOLD_SECONDS, LATE_ARRIVAL_MS, MAX_NULL_PERCENTAGE,
                               MIN_RECORDS_PER_BATCH)
from marketlake.functions.scores import quality_score
from marketlake.functions.times import millis_to_timestamp, utc_day, utc_floor
from marketlake.operators.dedupe import TRADE_IDENTITY, short_identity


def null_rate_check(df: DataFrame, max_null_percentage: float = MAX_NULL_PERCENTAGE,
                    by: str = "exchange") -> DataFrame:
    """Percent of NULLs per column and ``by`` value, passing at ``max_null_percentage`` or less.

    One aggregate counts the NULLs of every column; ``stack`` then turns the
    counts into one row per column.  ``''`` is not NULL.
    """
    cols = df.columns
    counts = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = counts.selectExpr(f"`{by}`", "_rows", f"stack({len(cols)}, {pairs}) AS (column_name, _nulls)")
    pct = F.lit(100.0) * F.col("_nulls") / F.col("_rows")
    return long.select(by, "column_name", F.col("_rows").alias("rows"), pct.alias("null_percent"),
                       (pct <= max_null_percentage).alias("passed"))


def batch_size_check(trades: DataFrame, min_records: int = MIN_RECORDS_PER_BATCH) -> DataFrame:
    """Rows per exchange and minute of arrival, every minute from first to last, gaps as 0.

    Each minute with rows also stands for the empty ones up to the next, which is looked up within its
    day; for a day's last minute it comes from a table of one row per exchange and day.
    """
    minute = F.floor(F.unix_seconds("kafka_timestamp") / 60)
    counts = trades.where(F.col("kafka_timestamp").isNotNull()).groupBy("exchange", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("day", F.floor(F.col("minute") / 1440))
    days = counts.groupBy("exchange", "day").agg(F.min("minute").alias("first")).select(
        "exchange", "day", F.lead("first").over(Window.partitionBy("exchange").orderBy("day")).alias("next_day"))
    in_day = Window.partitionBy("exchange", "day").orderBy("minute")
    placed = counts.withColumn("next", F.lead("minute").over(in_day)).join(days, ["exchange", "day"])
    until = F.coalesce("next", "next_day", F.col("minute") + 1) - 1
    filled = placed.select("exchange", "rows", F.posexplode(F.sequence("minute", until)).alias("gap", "minute"))
    rows = F.when(F.col("gap") == 0, F.col("rows")).otherwise(0)
    return filled.select("exchange", F.timestamp_seconds(F.col("minute") * 60).alias("minute_start"),
                         rows.alias("rows"), (rows >= min_records).alias("passed"))


def freshness_check(trades: DataFrame, threshold_seconds: float = FRESHNESS_THRESHOLD_SECONDS,
                    as_of=None) -> DataFrame:
    """How far each feed's latest event lags behind ``as_of``, passing at the threshold or less.

    ``as_of`` defaults to the latest broker time in the table, taken as a
    scalar subquery so that nothing passes through the driver.
    """
    ref = F.lit(as_of).cast("timestamp") if as_of is not None else trades.agg(F.max("kafka_timestamp")).scalar()
    latest = trades.groupBy("exchange", "symbol").agg(F.max("timestamp").alias("_latest_ms"))
    lag = (F.unix_micros(ref) - F.col("_latest_ms") * F.lit(1000)) / F.lit(1_000_000.0)
    return latest.select("exchange", "symbol", millis_to_timestamp("_latest_ms").alias("latest_event"),
                         lag.alias("lag_seconds"),
                         F.coalesce(lag <= threshold_seconds, F.lit(False)).alias("passed"))


def data_quality_report(trades: DataFrame, late_ms: int = LATE_ARRIVAL_MS) -> DataFrame:
    """Daily quality summary per exchange (day of broker time).

    Counts are summed per distinct trade first and per (exchange, day) after,
    so the repeat count needs no separate distinct pass.
    """
    lag = F.unix_millis("kafka_timestamp") - F.col("timestamp")
    score = quality_score(F.col("price"), F.col("volume"), F.col("symbol"), F.col("exchange"), F.col("timestamp"))
    flags = trades.select(
        *short_identity(), utc_day("kafka_timestamp").alias("day"),
        (F.col("price").isNotNull() & F.col("volume").isNotNull() & F.col("symbol").isNotNull()).cast("int")
        .alias("_valid"),
        score.alias("_score"),
        F.col("price").isNull().cast("int").alias("_null_price"),
        F.coalesce((F.col("volume") <= 0).cast("int"), F.lit(0)).alias("_bad_volume"),
        F.coalesce((F.col("timestamp").isNotNull() & (lag > late_ms)).cast("int"), F.lit(0)).alias("_late"))
    per_trade = flags.groupBy("exchange", "day", *[c for c in TRADE_IDENTITY if c != "exchange"]).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_valid").alias("_valid"), F.sum("_score").alias("_score_sum"),
        F.count("_score").alias("_scored"), F.sum("_null_price").alias("_null_price"),
        F.sum("_bad_volume").alias("_bad_volume"), F.sum("_late").alias("_late"))
    daily = per_trade.groupBy("exchange", "day").agg(
        F.sum("_rows").alias("rows"), F.sum("_valid").alias("valid_rows"),
        F.try_divide(F.sum("_score_sum"), F.sum("_scored")).alias("avg_quality_score"),
        F.sum("_null_price").alias("null_price_rows"), F.sum("_bad_volume").alias("bad_volume_rows"),
        F.sum("_late").alias("late_rows"), F.count(F.lit(1)).alias("_distinct"))
    return daily.select("exchange", "day", F.col("rows").cast("bigint"), F.col("valid_rows").cast("bigint"),
                        "avg_quality_score", F.col("null_price_rows").cast("bigint"),
                        F.col("bad_volume_rows").cast("bigint"), F.col("late_rows").cast("bigint"),
                        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeat_rows"))


def arrival_lag_stats(trades: DataFrame) -> DataFrame:
    """Hourly arrival lag per exchange (hour of broker time): rows, worst lag, rows late by 30 s and 10 min."""
    timed = trades.where(F.col("timestamp").isNotNull()).withColumn(
        "_lag", F.unix_millis("kafka_timestamp") - F.col("timestamp"))
    return (timed.groupBy("exchange", utc_floor("kafka_timestamp", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max("_lag").alias("max_lag_ms"),
                 F.count(F.when(F.col("_lag") > 30_000, F.lit(1))).alias("late_30s"),
                 F.count(F.when(F.col("_lag") > 600_000, F.lit(1))).alias("late_600s")))

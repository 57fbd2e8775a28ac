"""Correcting written bars for trades that came after their window had closed.

A stream drops such trades.  They still reach the Silver table, so the windows they belong to can be computed
again and put in the place of the incomplete bars; all other bars stay untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.config import BAR_LABEL, BAR_SLIDE, BAR_WINDOW
from marketlake.functions.joins import join_on
from marketlake.functions.times import utc_day
from marketlake.operators.bars import VWAP_COLUMNS, multi_windowed, vwap_of_windows
from marketlake.session import new_work_dir
from marketlake.sources.tables import write_table

BAR_KEY = ["standard_symbol", "exchange", "window_start", "window_end", "window_duration"]


def _windowed(trades: DataFrame, duration: str, slide: str, label: str) -> DataFrame:
    """Each trade once per window, with ``is_late``: the window had closed before the trade's micro-batch."""
    late = F.coalesce(F.unix_millis("window.end") <= F.col("watermark_ms"), F.lit(False))
    return multi_windowed(trades, [(duration, slide, label)]).withColumn("is_late", late)


def _dated(bars: DataFrame) -> DataFrame:
    return bars.withColumn("day", utc_day("window_start"))


def write_bars_in_time(trades: DataFrame, path: str, duration: str = BAR_WINDOW, slide: str = BAR_SLIDE,
                       label: str = BAR_LABEL) -> None:
    """VWAP bars of the trades that came in time, as a stream leaves them, partitioned by day.

    ``trades`` are Silver trades with the ``watermark_ms`` in force when they arrived (``late_data.with_watermark``).
    """
    in_time = _windowed(trades, duration, slide, label).where(~F.col("is_late"))
    write_table(_dated(vwap_of_windows(in_time)), path, partition_by=["day"])


def correct_bars(trades: DataFrame, path: str, duration: str = BAR_WINDOW, slide: str = BAR_SLIDE,
                 label: str = BAR_LABEL) -> DataFrame:
    """Merge bars that count late trades too into the table at ``path``; return what has changed.

    Only windows with a late trade are computed again.  A bar that already counts them all stays, so a
    second run changes nothing.  The days that hold a changed bar are written anew, from a copy in the work folder
    that also serves to repair them should the job break off; files of other days are not touched.
    """
    spark = trades.sparkSession
    pairs = _windowed(trades, duration, slide, label).withColumns(
        {"window_start": F.col("window.start"), "window_end": F.col("window.end")})
    late = pairs.where("is_late").groupBy(*BAR_KEY).agg(F.count("*").alias("late_trades"))
    work = new_work_dir(spark, "bar_corrections")
    late.write.parquet(f"{work}/late")
    late = spark.read.schema(late.schema).parquet(f"{work}/late")

    complete = join_on(vwap_of_windows(join_on(pairs, late, BAR_KEY, "left_semi")), late, BAR_KEY)
    written = spark.read.parquet(path)
    old: list[str | Column] = [F.col(c).alias(f"old_{c}") for c in ("vwap", "total_volume", "num_trades")]
    compared = join_on(complete, written.select(*BAR_KEY, *old), BAR_KEY, "left")
    changed = _dated(compared.where("old_num_trades is null or old_num_trades < num_trades"))
    changed.write.parquet(f"{work}/changed")
    changed = spark.read.schema(changed.schema).parquet(f"{work}/changed")

    kept = join_on(written.join(changed.select("day").distinct(), "day", "left_semi"), changed, BAR_KEY, "left_anti")
    columns = [*VWAP_COLUMNS, "day"]
    kept.select(*columns).unionByName(changed.select(*columns)).write.parquet(f"{work}/days")
    days = spark.read.schema(changed.select(*columns).schema).parquet(f"{work}/days")
    (days.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    origin = F.when(F.col("old_num_trades").isNull(), "inserted").otherwise("updated")
    return changed.select("standard_symbol", "exchange", "window_start", "window_end", "late_trades", "old_vwap",
                          F.col("old_total_volume").alias("old_volume"), "vwap", "total_volume", "num_trades",
                          origin.alias("origin"))

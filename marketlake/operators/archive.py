"""A daily archive of cleaned trades, in which any day can be loaded again."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.config import ROWS_PER_FILE
from marketlake.functions.symbols import with_standard_symbol
from marketlake.functions.times import millis_to_timestamp, utc_day
from marketlake.operators.cleaning import clamped_volume, valid_trades
from marketlake.operators.dedupe import dedupe_trades
from marketlake.sources.tables import read_declared

ARCHIVED = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("exchange", T.StringType()),
    T.StructField("standard_symbol", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()), T.StructField("side", T.StringType()),
    T.StructField("trade_id", T.LongType()), T.StructField("event_time", T.TimestampType())])


def _day_folder(day: date | None) -> str:
    return f"day={day.isoformat() if day else '__HIVE_DEFAULT_PARTITION__'}"


def archive_rows(trades: DataFrame, aliases: DataFrame) -> DataFrame:
    """Bronze trades as the archive holds them: each once, complete, named and dated."""
    named = with_standard_symbol(valid_trades(dedupe_trades(trades)), aliases)
    timed = named.withColumns({"volume": clamped_volume(), "event_time": millis_to_timestamp("timestamp")})
    return timed.withColumn("day", utc_day("event_time")).select(*ARCHIVED.names)


def write_archive(trades: DataFrame, aliases: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Archive all days in a new folder, partitioned by day.

    Rebalancing gathers a day's rows before they are written, so each day gets few, large files; a day too
    large for one task is split.
    """
    (archive_rows(trades, aliases).hint("rebalance", "day").write.mode("errorifexists").partitionBy("day")
     .option("maxRecordsPerFile", rows_per_file).parquet(path))


def reload_day(trades: DataFrame, aliases: DataFrame, path: str, day: date | None,
               rows_per_file: int = ROWS_PER_FILE) -> None:
    """Load one UTC day again (None: trades without a time), replacing that day's files and no others.

    Only this day's trades are read.  A day that has no trades any more becomes empty.  A load that broke off
    leaves the day incomplete until it is repeated.
    """
    if day is None:
        chosen = trades.where(F.col("timestamp").isNull())
    else:
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        first, after = (int(t.timestamp()) * 1000 for t in (start, start + timedelta(days=1)))
        chosen = trades.where((F.col("timestamp") >= first) & (F.col("timestamp") < after))
    (archive_rows(chosen, aliases).drop("day").hint("rebalance").write.mode("overwrite")
     .option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/{_day_folder(day)}"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived trades."""
    return read_declared(spark, path, ARCHIVED)

"""Versioned ticker table jobs: reads, writes, upserts, rewrites and history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import RETENTION_HOURS
from marketlake.operators import archive, upkeep
from marketlake.operators.merge import daily_ranges, merge_into
from marketlake.session import new_work_dir
from marketlake.sources.tables import read_table as scan
from marketlake.sources.tables import table_path, write_table as save

SNAPSHOT_COLUMNS = ["load_id", "load_ts", "exchange", "symbol", "last_price", "best_bid", "best_ask", "volume_24h",
                    "event_time"]
MARKET = ["exchange", "symbol"]


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned ticker table with the schemas of all its files merged."""
    return scan(spark, table_path(tables_dir, "ticker_snapshots")).select(*SNAPSHOT_COLUMNS)


def write_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite, then append, the ticker rows into a new folder partitioned by exchange; read back."""
    rows = scan(spark, table_path(tables_dir, "ticker_snapshots"))
    path = new_work_dir(spark, "ticker_table")
    save(rows, path, mode="overwrite", partition_by=["exchange"])
    save(rows, path, mode="append", partition_by=["exchange"])
    return scan(spark, path, partition_by=["exchange"]).select(*SNAPSHOT_COLUMNS)


def upsert_ticker_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest ticker per market into the current ticker table, written as a new load."""
    snapshots = scan(spark, table_path(tables_dir, "ticker_snapshots"))
    latest_load = snapshots.agg(F.max("load_id")).scalar()
    target = snapshots.where(F.col("load_id") == latest_load)
    tickers = spark.read.parquet(table_path(tables_dir, "tickers")).where(
        F.col("symbol").isNotNull() & F.col("last_price").isNotNull())
    source = upkeep.latest_per_key(tickers, MARKET, "kafka_timestamp",
                                   ["last_price", "best_bid", "best_ask", "volume", "timestamp"])
    merged = upkeep.upsert(
        target.select(*MARKET, "last_price", "best_bid", "best_ask", "volume_24h", "event_time"),
        source, MARKET,
        updates={"last_price": "src.last_price", "best_bid": "src.best_bid", "best_ask": "src.best_ask",
                 "volume_24h": "src.volume", "event_time": "src.timestamp"})
    new_load = merged.withColumns({
        "load_id": F.coalesce(latest_load, F.lit(-1)) + F.lit(1),
        "load_ts": F.current_timestamp()})
    path = new_work_dir(spark, "ticker_state")
    new_load.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*MARKET, "last_price", "best_bid", "best_ask", "volume_24h",
                                           "event_time", "origin")


def merge_daily_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest ticker load into each market's daily price range."""
    snapshots = scan(spark, table_path(tables_dir, "ticker_snapshots"))
    newest = snapshots.agg(F.max("load_id")).scalar()
    columns = ["exchange", "symbol", "day_start", "day_end", "low_price", "high_price", "num_rows"]
    return merge_into(
        daily_ranges(snapshots.where(F.col("load_id") < newest)).select(*columns),
        daily_ranges(snapshots.where(F.col("load_id") == newest)),
        new_work_dir(spark, "daily_ranges"),
        condition="target.exchange = source.exchange and target.symbol = source.symbol "
                  "and source.load_ts >= target.day_start and source.load_ts < target.day_end",
        updates={"low_price": "least(target.low_price, source.low_price)",
                 "high_price": "greatest(target.high_price, source.high_price)",
                 "num_rows": "target.num_rows + source.num_rows"},
        inserts={c: f"source.{c}" for c in columns})


def archive_trades(spark: SparkSession, tables_dir: str, day: date = date(2024, 3, 5)) -> DataFrame:
    """Archive all trades by day, load one day again, and read the archive."""
    trades = spark.read.parquet(table_path(tables_dir, "trades"))
    aliases = spark.read.parquet(table_path(tables_dir, "symbol_aliases"))
    path = new_work_dir(spark, "trade_archive")
    archive.write_archive(trades, aliases, path)
    archive.reload_day(trades, aliases, path, day)
    return archive.read_archive(spark, path)


def compact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker table rewritten as few large files in a new folder, read back."""
    return compact_folder(spark, table_path(tables_dir, "ticker_snapshots"))


def compact_folder(spark: SparkSession, source: str, partition_by: list[str] | None = None) -> DataFrame:
    """Compact the table at ``source`` into a new folder and read it back."""
    path = new_work_dir(spark, "compacted")
    upkeep.compact(scan(spark, source, partition_by=partition_by or ()), path, partition_by)
    return scan(spark, path, partition_by=partition_by or ())


def zorder_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze trades rewritten clustered on symbol and event time, read back."""
    trades = spark.read.parquet(table_path(tables_dir, "trades"))
    path = new_work_dir(spark, "trades_zorder")
    upkeep.zorder_cluster(trades, path, ["symbol", "timestamp"])
    return spark.read.parquet(path).select(*trades.columns)


def table_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-05T00:00:00Z",
                version: int | None = None) -> DataFrame:
    """The ticker table as it stood at ``as_of`` (or at a version)."""
    table = scan(spark, table_path(tables_dir, "ticker_snapshots"))
    return upkeep.table_as_of(table, MARKET, as_of=as_of, version=version).select(*SNAPSHOT_COLUMNS)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten latest loads, newest first, with time and row count."""
    return upkeep.load_history(scan(spark, table_path(tables_dir, "ticker_snapshots")))


def expire_versions(spark: SparkSession, tables_dir: str, now: str = "2024-03-12T00:00:00Z",
                    retention_hours: float = RETENTION_HOURS) -> DataFrame:
    """Ticker rows without versions superseded before the retention cutoff, written to a new folder."""
    table = scan(spark, table_path(tables_dir, "ticker_snapshots"))
    kept = upkeep.expire_versions(table, MARKET, now, retention_hours)
    path = new_work_dir(spark, "ticker_expired")
    kept.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)

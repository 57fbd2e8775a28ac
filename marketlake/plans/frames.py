"""Frame decoding and message-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import new_work_dir
from marketlake.sources import drift
from marketlake.sources import frames as fr
from marketlake.sources import messages as msg
from marketlake.plans.inputs import load


def classify_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured frame with its message type or control/unknown/malformed label."""
    return fr.classify_frames(load(spark, tables_dir, "raw_frames"))


def decode_trade_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades decoded from the frames of all three exchanges."""
    return fr.decode_trade_frames(load(spark, tables_dir, "raw_frames"))


def decode_book_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book rows decoded from depth, snapshot and update frames."""
    return fr.decode_book_frames(load(spark, tables_dir, "raw_frames"))


def decode_ticker_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker rows decoded from ticker frames."""
    return fr.decode_ticker_frames(load(spark, tables_dir, "raw_frames"))


def decode_spread_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best bid/ask quotes decoded from kraken spread frames."""
    return fr.decode_spread_frames(load(spark, tables_dir, "raw_frames"))


def quarantine_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames without decodable market data, written to a quarantine table and read back."""
    path = new_work_dir(spark, "quarantine_frames")
    fr.quarantine_frames(load(spark, tables_dir, "raw_frames")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded frames as message-log records, written to a log folder by topic and read back."""
    path = new_work_dir(spark, "message_log")
    msg.write_log(msg.publish_messages(load(spark, tables_dir, "raw_frames")), path)
    return spark.read.parquet(path).select("topic", "key", "value")


def parse_trade_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze trades parsed from raw-trades log records."""
    return msg.parse_trade_messages(load(spark, tables_dir, "log_records"))


def parse_book_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze books parsed from raw-orderbook log records."""
    return msg.parse_book_messages(load(spark, tables_dir, "log_records"))


def parse_ticker_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze tickers parsed from raw-ticker log records."""
    return msg.parse_ticker_messages(load(spark, tables_dir, "log_records"))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that each exchange's log messages carry, compared with the declared schemas."""
    return drift.schema_drift(load(spark, tables_dir, "log_records"))
